"""Benchmark decontamination: find the spans that training documents share with benchmark items.

Both sides are fingerprinted by winnowing (Schleimer et al., "Winnowing: Local Algorithms for Document
Fingerprinting", 2003), which keeps only the minimum k-gram hash in each sliding window of words. A window
selects the same hash regardless of its position, so no shared window is missed even though fewer than a
third of the hashes are joined. Each hit is then expanded to its surrounding windows, which are verified
word by word, and overlapping windows are merged into maximal spans. Everything runs in Spark SQL.

The benchmark fingerprints are stored in a blocked Bloom filter, a table of bounded size that can always be
broadcast. The corpus is therefore scanned once and never shuffled; only the few words around each hit are
passed downstream.

Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. An item shorter
than the window size is treated as a single window. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.functions.text import lower_case
from forecourt.llm.arrays import expand_spans, collapse_to_ranges
from forecourt.llm.corpus import (
    select_keyed_records,
    select_keyed_texts,
    lower_ascii,
    text_or_empty,
    drop_rejected_rows,
)
from forecourt.operators.joins import Lookup, left_join_lookups, inner_join_lookup
from forecourt.sources.scratch import materialise

WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

# At 64 bits per row, a benchmark of three million words gives a false positive rate of about 1 in 500.
PREFILTER_ROWS = 1 << 20

# Texts are winnowed in overlapping blocks so that the cost per window is independent of the text length.
_BLOCK_WORDS = 512

# The low bits of a k-gram hash store its position in the block, so the leftmost k-gram wins ties.
_POSITION_MASK = (1 << 20) - 1


@dataclass(frozen=True)
class _Winnowing:
    """Selects a fingerprint in every run of ``span`` words, covering window ``lengths`` of at least ``span``."""

    span: int
    lengths: Sequence[int]

    @property
    def gram_words(self) -> int:
        """The k-gram size. Shorter k-grams give fewer fingerprints but more false positives."""
        return min(self.span, max(3, self.span // 2))

    def ranked_grams(self) -> dict[str, Column]:
        """Return the k-gram hashes of the window at ``start`` and the previous window, keyed by column name."""

        def hash_gram(gram_offset: int) -> Column:
            gram = reduce(
                lambda a, b: a.bitwiseXOR(b),
                (shiftleft(f"word_{gram_offset + n}", n) for n in range(k)),
            )
            return gram.bitwiseAND(~_POSITION_MASK).bitwiseOR(
                col("start") + (gram_offset - 1)
            )

        k = self.gram_words
        return {
            f"gram_{self.span}_{gram_offset}": hash_gram(gram_offset)
            for gram_offset in range(self.span - k + 2)
        }

    def new_pick(self) -> Column:
        """Return the minimum k-gram hash of the window at ``start``, or null if the previous window selected it."""
        grams = list(map(col, self.ranked_grams()))
        start = col("start")
        min_hash = reduce(least, grams[1:])
        prev_min_hash = reduce(least, grams[:-1])
        return when(
            (start + self.span <= size("words"))
            & ((start == 0) | (min_hash != prev_min_hash)),
            min_hash,
        )

    def extend(self, hits: DataFrame) -> DataFrame:
        """Expand this winnowing's hits to the ``span`` and ``wording`` of each window containing a matched k-gram."""
        position, start, length = map(col, ("position", "start", "length"))
        with_lengths = hits.filter(col("winnowing") == self.span).withColumn(
            "length", explode(lit(list(self.lengths)))
        )
        windows = with_lengths.withColumn(
            "start", explode(sequence(position + self.gram_words - length, position))
        )
        in_bounds = windows.filter((start >= 0) & (start + length <= size("words")))
        span = struct(
            (col("offset") + start).alias("start"),
            (col("offset") + start + length).alias("end"),
        )
        return in_bounds.select("row", span.alias("span"), _window_text())


@dataclass(frozen=True)
class _Benchmark:
    """Benchmark ``items`` with their ``words`` and window ``length``, and the winnowing schemes that cover them."""

    items: DataFrame
    winnowings: Sequence[_Winnowing]
    sieve_rows: int

    @classmethod
    def of(cls, benchmark: DataFrame, window_words: int, sieve_rows: int) -> _Benchmark:
        """Tokenise the benchmark and choose its winnowing schemes.

        Short items need a smaller span. Rounding their length down to a power of two limits the number of schemes.
        """
        if min(window_words, sieve_rows) < 1:
            raise ValueError(
                "A window needs at least one word, and the sieve at least one row"
            )
        items = benchmark.select("item_id", _extract_words()).filter(size("words") > 0)
        items = materialise(
            items.withColumn("length", least(size("words"), lit(window_words))), "items"
        )
        lengths = sorted(
            length for (length,) in items.select("length").distinct().collect()
        ) or [window_words]
        by_span = groupby(
            lengths,
            lambda length: (
                length if length == window_words else 1 << length.bit_length() - 1
            ),
        )
        return cls(
            items,
            [
                _Winnowing(span, list(window_lengths))
                for span, window_lengths in by_span
            ],
            sieve_rows,
        )

    def hits(self, texts: DataFrame) -> DataFrame:
        """Return each Bloom filter hit with its context ``words``, their ``offset`` and its ``position`` among them.

        Every document gets at least one row, with null words if necessary, so this pass also yields ``n_words``.
        """
        tokenised = texts.select("row", _extract_words()).withColumn(
            "n_words", size("words").cast("long")
        )
        joined = self._picks(tokenised).join(
            broadcast(self._sieve()), "sieve_row", "left"
        )
        is_hit = col("sought").bitwiseAND(col("bits")) == col("bits")

        context_size = max(
            max(winnowing.lengths) - winnowing.gram_words
            for winnowing in self.winnowings
        )
        context_start = greatest(col("position") - context_size, lit(0))
        hit_contexts = joined.filter(is_hit | (col("start") == 0)).select(
            *("row", "n_words", "winnowing"),
            when(
                is_hit,
                F.slice("words", context_start + 1, context_size + self._longest),
            ).alias("words"),
            (col("offset") + context_start).alias("offset"),
            (col("position") - context_start).alias("position"),
        )
        return materialise(hit_contexts, "hits")

    def windows(self) -> DataFrame:
        """Return the ``wording`` and ``item_id`` of every benchmark window."""
        starts = explode(sequence(lit(0), size("words") - col("length")))
        return self.items.withColumn("start", starts).select(_window_text(), "item_id")

    def shared_windows(self, hits: DataFrame) -> DataFrame:
        """Return ``row``, ``span`` and ``wording`` once per window occurrence, however many items it matches."""
        candidates = (
            winnowing.extend(hits.dropna(subset="words"))
            for winnowing in self.winnowings
        )
        window_texts = self.windows().select("wording").distinct()
        return inner_join_lookup(
            reduce(DataFrame.union, candidates), Lookup(window_texts, ["wording"])
        )

    def owners(self, matches: DataFrame) -> DataFrame:
        """Return matching ``row`` and ``item_id`` pairs, deduplicating each document's window texts before the join."""
        item_lookup = Lookup(self.windows().distinct(), ["wording"], may_flood=True)
        return left_join_lookups(
            matches.select("row", "wording").distinct(), item_lookup
        ).drop("wording")

    @property
    def _longest(self) -> int:
        return self.winnowings[-1].lengths[-1]

    def _sieve(self) -> DataFrame:
        """Build the Bloom filter (``sought`` bits per ``sieve_row``), using only each item's own winnowing scheme."""
        spans = (
            when(col("length").isin(*winnowing.lengths), winnowing.span)
            for winnowing in self.winnowings
        )
        fingerprints = self._picks(self.items).filter(
            col("winnowing") == coalesce(*spans)
        )
        return fingerprints.groupBy("sieve_row").agg(bit_or("bits").alias("sought"))

    def _picks(self, texts: DataFrame) -> DataFrame:
        """Return one row per fingerprint: its block of ``words``, ``position`` in it, ``sieve_row`` and ``bits``.

        The first window of a block gets a row even without a fingerprint. Rows for the other windows exist only
        as loop iterations in Spark's generated code, which is several times faster than using array functions.
        """
        offsets = sequence(
            lit(0), greatest(size("words") - 1, lit(0)), lit(_BLOCK_WORDS)
        )
        block = F.slice("words", col("offset") + 1, _BLOCK_WORDS + self._longest - 1)
        windows = (
            texts.withColumn("offset", explode(offsets))
            .withColumn("words", block)
            # Lowercasing all letters is faster than lowercasing ASCII only, and can only add candidate hits.
            .withColumn(
                "hashes", transform("words", lambda word: xxhash64(lower_case(word)))
            )
            .withColumn("start", explode(sequence(lit(0), size("words"))))
            .withColumns(
                {
                    f"word_{n}": get("hashes", col("start") + (n - 1))
                    for n in range(self._longest + 1)
                }
            )
        )
        for winnowing in self.winnowings:
            windows = windows.withColumns(winnowing.ranked_grams())

        new_min_hashes = posexplode(
            array(*(winnowing.new_pick() for winnowing in self.winnowings))
        )
        min_hash = col("pick")
        spans = lit([winnowing.span for winnowing in self.winnowings])
        fingerprints = windows.select(
            "*", new_min_hashes.alias("number", "pick")
        ).filter(min_hash.isNotNull() | (col("start") == 0))
        bloom_hash = when(
            min_hash.isNotNull(),
            xxhash64("number", min_hash.bitwiseAND(~_POSITION_MASK)),
        )
        return fingerprints.withColumn("mixed", bloom_hash).withColumns(
            {
                "winnowing": spans[col("number")],
                "position": min_hash.bitwiseAND(_POSITION_MASK).cast("int"),
                "sieve_row": shiftrightunsigned("mixed", 12) % self.sieve_rows,
                "bits": expr(
                    "shiftleft(1L, int(mixed & 63)) | shiftleft(1L, int(shiftright(mixed, 6) & 63))"
                ),
            }
        )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    sieve_rows: int = PREFILTER_ROWS,
) -> DataFrame:
    """Report benchmark overlap per input row: ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. A word counts as a hit if it lies in a window that matches an item.
    ``spans`` are the maximal runs of such words, zero-based and end-exclusive. ``item_ids`` are sorted and
    distinct; an item with a null id produces hits but is not listed. Duplicate rows get identical results.
    ``sieve_rows`` bounds the broadcast Bloom filter. It affects how many windows are compared, never the result.
    """
    benchmark_index = _Benchmark.of(benchmark, window_words, sieve_rows)
    hits = benchmark_index.hits(select_keyed_texts(docs))
    matches = materialise(benchmark_index.shared_windows(hits), "windows")
    combined = hits.select("row", "n_words")
    for df in (matches.drop("wording"), benchmark_index.owners(matches)):
        combined = combined.unionByName(df, allowMissingColumns=True)
    per_document = combined.groupBy("row").agg(
        F.max("n_words").alias("n_words"),
        expand_spans(collect_set("span")).alias("hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    n_hit = size("hit").cast("long").alias("n_hit")
    spans = collapse_to_ranges(col("hit")).alias("spans")
    return per_document.select("row.doc_id", "n_words", n_hit, spans, "item_ids")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    sieve_rows: int = PREFILTER_ROWS,
) -> DataFrame:
    """Return the rows in which :func:`contamination` finds no hits, preserving all columns."""
    benchmark_index = _Benchmark.of(benchmark, window_words, sieve_rows)
    records = select_keyed_records(docs)
    return drop_rejected_rows(
        records,
        benchmark_index.shared_windows(benchmark_index.hits(records))
        .select("row")
        .distinct(),
    )


def _extract_words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0).alias("words")


def _window_text() -> Column:
    """Return the ``length`` words beginning at ``start``, normalised for comparison."""
    return lower_ascii(
        array_join(F.slice("words", col("start") + 1, col("length")), " ")
    ).alias("wording")
