"""Corpus operators with their production settings, exposed as ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``. Queries return
digests in place of large outputs. Files are written to a new directory under ``spark.checkpoint.dir``.
Constants ending in ``_SQL`` are reference implementations of the queries in plain DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from forecourt.llm.best_fit_packing import pack_best_fit
from forecourt.llm.collocations import score_collocations, top_collocations
from forecourt.llm.corpus import lower_ascii, read_table
from forecourt.llm.decontamination import contamination
from forecourt.llm.exact_dedup import exact_duplicates
from forecourt.llm.line_dedup import remove_repeated_lines
from forecourt.llm.packing import pack_by_source_mix
from forecourt.llm.passage_dedup import remove_repeated_passages
from forecourt.llm.personal_data import PII_RECOGNIZERS, find_personal_data
from forecourt.llm.phrase_counts import find_frequent_phrases
from forecourt.llm.simhash import near_duplicates
from forecourt.llm.token_files import read_token_files, write_token_files
from forecourt.llm.tokens import ID_TYPE, Vocabulary, tokenizer_path
from forecourt.llm.toxicity import ToxicityModel, predict_toxicity
from forecourt.llm.warc import archive_pages, summarise_archived_pages
from forecourt.llm.warc_chunks import read_chunks
from forecourt.sources.scratch import scratch_path

END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
TOKEN_FILE_TOKENIZER = "byte_bpe_50k.json"


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and the smallest id in its cluster at Hamming distance 2."""
    clusters = near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint = lower_ascii(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return clusters.select("doc_id", fingerprint, "component_id", "kept")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and passages that together span at least 25 words or the entire document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line spans from the documents, keeping the first occurrence."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read them back and summarise each page."""
    output_dir = scratch_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), output_dir)
    pages = summarise_archived_pages(read_chunks(spark, output_dir))
    return pages.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "digest_ok",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern-matched PII spans.

    ``spans`` lists all spans, including those detected by the model.
    """
    pattern_spans = F.filter("spans", lambda span: span["by_form"])

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(recognizer.kind) for recognizer in PII_RECOGNIZERS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences that each preserve the source mix. Return one row per piece."""
    return pack_with_defaults(read_table(spark, data_dir, "documents")).drop("ids")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to bit-packed token files, then read them back and summarise each document."""
    output_dir = scratch_path(spark, "token-files")
    vocabulary = Vocabulary(spark, tokenizer_path(TOKEN_FILE_TOKENIZER), END_ID)
    write_token_files(read_table(spark, data_dir, "documents"), vocabulary, output_dir)
    n_tokens = (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest id and the size of each document's duplicate group, after normalising whitespace."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised FROM documents)
WINDOW equal AS (PARTITION BY normalised)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words covered by benchmark 10-grams per document, and a digest of the matched item ids."""
    report = contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark)
), items AS (
    SELECT item_id, words, least(len(words), 10) AS n FROM texts WHERE doc_id IS NULL AND len(words) > 0
), item_windows AS (
    SELECT item_id, n,
           unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS wording
    FROM items
), doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS place,
           unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS wording
    FROM texts, (SELECT DISTINCT n FROM items) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + n)) AS word_no
          FROM doc_windows JOIN item_windows USING (wording))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the 20% holdout labels."""
    scores = predict_toxicity(
        read_table(spark, data_dir, "documents"),
        train_default_toxicity_model(spark, data_dir),
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-fit pack documents into 1,024-token sequences, splitting only longer documents. Return one row per piece."""
    vocabulary = Vocabulary(spark, tokenizer_path(TOKEN_FILE_TOKENIZER), END_ID)
    pieces = pack_best_fit(read_table(spark, data_dir, "documents"), vocabulary)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases of 2 to 5 words that occur at least 100 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts at the lowest-scoring
    split, and ``n`` is the language's total word count.
    """
    ranked = top_collocations(
        score_collocations(
            find_frequent_phrases(read_table(spark, data_dir, "documents"))
        )
    )
    column_aliases = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "total_words": "n",
    }
    return ranked.select(
        "lang", "rank", "phrase", *column_aliases, "score"
    ).withColumnsRenamed(column_aliases)


PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)
), counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([array_to_string(words[i : i + k - 1], ' ') FOR i IN range(1, len(words) - k + 2)])
              AS phrase
          FROM (SELECT *, unnest(range(1, 6)) AS k FROM pieces))
    GROUP BY lang, phrase HAVING f >= 100
), cuts AS (
    SELECT whole.lang, whole.phrase, whole.f AS a, k, len(whole.words) AS n_words, first.phrase AS first_part,
           rest.phrase AS rest_part, first.f AS l, rest.f AS r, n, (1000::HUGEINT * a * n // (l::HUGEINT * r)) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) whole
    JOIN counts first ON first.lang = whole.lang AND first.words = whole.words[:k]
    JOIN counts rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) sizes ON sizes.lang = whole.lang
), absorbed AS (
    SELECT lang, first_part AS phrase FROM cuts WHERE k = n_words - 1 AND a = l
    UNION SELECT lang, rest_part FROM cuts WHERE k = 1 AND a = r
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n,
       score::BIGINT AS score
FROM (SELECT DISTINCT ON (lang, phrase) * FROM cuts ORDER BY score, k) ANTI JOIN absorbed USING (lang, phrase)
QUALIFY rank <= 2000
"""


def is_held_out() -> Column:
    """Return whether a document's label is held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_default_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), train_labels)


def pack_with_defaults(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and return each piece with its token ids and their checksum."""
    vocabulary = Vocabulary(
        docs.sparkSession, tokenizer_path(PACKING_TOKENIZER), END_ID
    )
    pieces = pack_by_source_mix(docs, vocabulary).withColumn("ids_crc32", crc32("ids"))
    metadata_columns = "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    return pieces.select(*metadata_columns, "sequence_id", "offset", "source", "ids")
