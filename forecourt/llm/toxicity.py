"""Compression-based toxicity classifier: toxic text compresses better with a dictionary trained on toxic text.

Two Zstandard dictionaries are trained. The toxic one holds the words and stems that distinguish toxic
examples; the ordinary one holds hard negatives, i.e. non-toxic words that share a substring with them. Hard
negatives are also added to the toxic dictionary, so they compress equally well with both. Zstandard's built-in
trainer is unsuitable: it selects by frequency, and even toxic documents consist mostly of non-toxic words.

Every window of a text is compressed with both dictionaries. The counts of windows whose compression gain
reaches each of several thresholds are calibrated into a probability on out-of-fold examples.
Scoring is a single pass with no shuffle and reads only the text.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    col,
    count_if,
    explode,
    least,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from forecourt.llm.corpus import text_or_empty
from forecourt.llm.tasks import rebatch_by_bytes
from forecourt.sources.scratch import materialise, workspace
from forecourt.sources.versions import VersionLog

# Compression gain thresholds: the minimum bytes the toxic dictionary must save for a window to be counted.
_GAINS = (1, 2, 3, 4, 6, 8)

# A window holds as many whole words as fit into 56 bytes. At 64 or more unmatched bytes, Zstandard starts
# entropy coding the literals, and that saving would mask the gain from the dictionary.
_WINDOW_PATTERN = re.compile(rb"\S.{0,55}(?<=\S)(?!\S)|\S{56}")

# Words are delimited by double spaces, so that even a short word produces a match worth encoding.
_SEPARATOR = b"  "
_MIN_MATCH_BYTES = 6
_FRAGMENT_PATTERN = re.compile(
    rb"(?=([^\x80-\xbf].{%d}[\x80-\xbf]*))" % (_MIN_MATCH_BYTES - 1)
)
_KEEP_ALPHANUMERIC = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)

# Appended to each window: Zstandard skips matching in the last bytes and stores barely compressible input raw.
_TRAILING_PADDING = _SEPARATOR + bytes(24)

# A run of letters is not treated as one word if it exceeds this length or contains a Chinese or Japanese
# character, detected by these lead bytes. Such runs are split into overlapping fragments (character n-grams).
_WORD_BYTES = 40
_UNSPACED_SCRIPT_LEAD_BYTES = bytes(range(0xE3, 0xEA))

# Adjacent fragments usually belong to the same word, so a fragment's context is taken this many positions away.
_FRAGMENTS_PER_WORD = 8

# Lengths of the word prefixes (stems) that are candidates for the toxic dictionary.
_STEM_LENGTHS = (4, 5, 6)

# Assumed fraction of a toxic word's occurrences that fall in toxic examples.
_PURITY_THRESHOLD = 0.9

_NUM_FOLDS = 4


@dataclass(frozen=True)
class Dictionaries:
    """Word lists for the ``toxic`` and ``ordinary`` (non-toxic) compression dictionaries."""

    toxic: Sequence[str]
    ordinary: Sequence[str]

    def features(self, texts: Iterable[str]) -> np.ndarray:
        """Return a feature row per text: intercept, length, and the count and fraction of windows per threshold."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress
        histograms = []
        for text in texts:
            windows = (
                _SEPARATOR + words + _TRAILING_PADDING
                for words in _WINDOW_PATTERN.findall(
                    _SEPARATOR.join(_extract_words(text)[0])
                )
            )
            gains = np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ],
                int,
            )
            histograms.append(
                np.bincount(gains.clip(0, _GAINS[-1]), minlength=_GAINS[-1] + 1)
            )
        tail_counts = (
            np.array(histograms)
            .reshape(-1, _GAINS[-1] + 1)[:, ::-1]
            .cumsum(axis=1)[:, ::-1]
        )
        windows, counts = np.maximum(tail_counts[:, :1], 1), tail_counts[:, _GAINS]
        # The intercept feature is large so that regularisation does not shift its weight onto the length feature.
        return np.hstack(
            [
                np.full_like(windows, 10),
                np.log(windows),
                np.log1p(counts),
                5 * np.sqrt(counts / windows),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Compression ``dictionaries`` and the logistic regression ``weights`` that map their features to log-odds."""

    dictionaries: Dictionaries
    weights: Sequence[float]

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> ToxicityModel:
        """Train on the documents listed in ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

        At most ``max_examples`` documents are sampled by id hash. This bounds the size of the dictionaries, which
        include every word with enough evidence. Null ids and labels are skipped, and conflicting labels for an id
        or text resolve to toxic. A model trained without toxic examples rejects nothing.
        """
        with workspace(docs.sparkSession):
            examples = _select_training_examples(docs, labels, max_examples)
            *fold_dicts, final_dicts = _train_dictionaries(examples)
            # Add the empty text as a negative example, so that fitting works even when there are no others.
            rows = [
                (0, final_dicts.features([""])[0].tolist()),
                *sorted(_compute_out_of_fold_features(examples, fold_dicts).collect()),
            ]
        targets, features = map(np.array, zip(*rows))
        return cls(final_dicts, _fit_logistic_regression(features, targets).tolist())

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Null is scored as empty text, with no toxic windows."""
        dictionaries = self.dictionaries
        weights = self.weights

        def toxicity(texts: pd.Series) -> pd.Series:
            return pd.Series(
                _sigmoid(
                    (dictionaries.features(texts.fillna("")) * weights).sum(axis=1)
                )
            )

        return pandas_udf(toxicity, "double")(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, atomically replacing any previous version."""
        VersionLog(spark, path).commit([], model=json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load the latest model saved under ``path``."""
        model_data = json.loads(VersionLog(spark, path).current()["model"])
        return cls(Dictionaries(**model_data["dictionaries"]), model_data["weights"])


def predict_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity ``score`` for each input row."""
    return docs.select("doc_id", model.score(text_or_empty()).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.where(model.score(col("text")) < threshold)


def _extract_words(text: str) -> tuple[list[bytes], np.ndarray]:
    """Return the words of a text and, for each, the distance to its left and right context words."""
    normalised = text.lower().encode().translate(_KEEP_ALPHANUMERIC)
    tokens = normalised.split()
    if max(map(len, tokens), default=0) <= _WORD_BYTES and not _has_unspaced_script(
        normalised
    ):
        return tokens, np.ones(len(tokens), int)
    fragments = [
        (
            _extract_fragments(token)
            if len(token) > _WORD_BYTES or _has_unspaced_script(token)
            else [token]
        )
        for token in tokens
    ]
    counts = np.fromiter(map(len, fragments), int)
    return [*chain.from_iterable(fragments)], counts.clip(
        max=_FRAGMENTS_PER_WORD
    ).repeat(counts)


def _has_unspaced_script(data: bytes) -> bool:
    return not data.isascii() and any(
        byte in data for byte in _UNSPACED_SCRIPT_LEAD_BYTES
    )


def _extract_fragments(token: bytes) -> list[bytes]:
    """Return the shortest character n-gram at each position that reaches the minimum match length."""
    return _FRAGMENT_PATTERN.findall(token) or [token]


def _build_compressor(words: Sequence[str]) -> zstandard.ZstdCompressor:
    """Build a dictionary compressor. The entry delimiter never occurs in a window, so matches cannot span entries."""
    content = b"\x01".join(
        [*(_SEPARATOR + word.encode() + _SEPARATOR for word in words), b"\x01" * 8]
    )
    size_log = max(len(content).bit_length(), 16)
    search_params = {
        "window_log": max(size_log + 1, 22),
        "hash_log": size_log,
        "chain_log": size_log,
        "search_log": 4,
    }
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY, min_match=_MIN_MATCH_BYTES, **search_params
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return deduplicated texts with ``toxic`` and ``fold``. Ids are sampled first to avoid shuffling the corpus."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    text_per_id = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    deduplicated = text_per_id.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return materialise(
        deduplicated.withColumn(
            "fold", pmod(xxhash64("text"), lit(_NUM_FOLDS)).cast("int")
        ),
        "examples",
    )


def _train_dictionaries(examples: DataFrame) -> list[Dictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all examples."""
    word_counts = materialise(_count_word_occurrences(examples), "word-uses")
    toxic_total, ordinary_total = word_counts.agg(
        *(F.sum(col(name)[_NUM_FOLDS]) for name in ("toxic", "ordinary"))
    ).first()
    base_rate = ((toxic_total or 0) + 1) / (
        (toxic_total or 0) + (ordinary_total or 0) + 2
    )
    purity = base_rate + _PURITY_THRESHOLD * (1 - base_rate)
    toxic_weight = math.log(purity / base_rate)
    ordinary_weight = math.log((1 - purity) / (1 - base_rate))
    log_likelihood_ratio = zip_with(
        "toxic",
        "ordinary",
        lambda toxic, ordinary: toxic * toxic_weight + ordinary * ordinary_weight,
    )

    # Larger samples contain more words that look toxic by chance, so the threshold grows with the example count.
    threshold = math.log(examples.where(col("toxic") == 1).count() + 2)
    scored_words = word_counts.union(_count_stem_occurrences(word_counts)).select(
        "word", log_likelihood_ratio.alias("evidence")
    )
    candidates = scored_words.where(array_max("evidence") > threshold).collect()
    toxic_words = [
        sorted({word for word, scores in candidates if scores[fold] > threshold})
        for fold in range(_NUM_FOLDS + 1)
    ]
    return [
        Dictionaries([*words, *negatives], negatives)
        for words, negatives in zip(
            toxic_words, _find_hard_negatives(word_counts, toxic_words)
        )
    ]


def _count_word_occurrences(examples: DataFrame) -> DataFrame:
    """Count ``toxic`` and ``ordinary`` occurrences per ``word``, with each fold held out and then over all examples.

    A word counts once per document. Occurrences are deduplicated by context, so near-duplicates and
    shared passages do not inflate the counts. Toxic occurrences must differ in both left and right context,
    which also excludes words next to a template placeholder.
    """

    def extract_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", 2 << 20):
            words, context_distances = zip(
                *map(_extract_words, batch["text"].to_pylist())
            )
            words = pa.array(words, pa.list_(pa.string()))
            doc_indices = words.value_parent_indices().to_numpy()
            flat_words = words.flatten()
            _, first_indices = np.unique(
                doc_indices << 32 | flat_words.dictionary_encode().indices.to_numpy(),
                return_index=True,
            )
            offsets = words.offsets.to_numpy()
            doc_indices = doc_indices[first_indices]
            distances = np.concatenate(context_distances)[first_indices]
            positions = np.clip(
                [first_indices - distances, first_indices, first_indices + distances],
                offsets[doc_indices],
                offsets[doc_indices + 1] - 1,
            )
            columns = [
                *map(flat_words.take, positions),
                batch["toxic"].take(doc_indices),
                batch["fold"].take(doc_indices),
            ]
            yield pa.record_batch(columns, ["before", "word", "after", "toxic", "fold"])

    occurrences = examples.mapInArrow(
        extract_occurrences,
        "before string, word string, after string, toxic int, fold int",
    )
    only_fold = when(F.min("fold") == F.max("fold"), F.min("fold")).alias("only_fold")
    per_side_hashes = array(F.hash("before"), F.hash("after"))
    combined_hash = array(F.hash("before", "after"))
    contexts = posexplode(
        when(col("toxic") == 1, per_side_hashes).otherwise(combined_hash)
    ).alias("side", "context")
    distinct_contexts = (
        occurrences.select("*", contexts)
        .groupBy("word", "toxic", "side", "context")
        .agg(only_fold)
    )

    def count_contexts(label: int, side: int, fold: int) -> Column:
        return count_if(
            (col("toxic") == label)
            & (col("side") == side)
            & ~col("only_fold").eqNullSafe(fold)
        )

    return distinct_contexts.groupBy("word").agg(
        array(
            *(
                least(count_contexts(1, 0, fold), count_contexts(1, 1, fold))
                for fold in range(_NUM_FOLDS + 1)
            )
        ).alias("toxic"),
        array(*(count_contexts(0, 0, fold) for fold in range(_NUM_FOLDS + 1))).alias(
            "ordinary"
        ),
    )


def _count_stem_occurrences(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts by stem (prefix) to generalise to unseen word forms. Each toxic word counts once."""
    stems = explode(
        array_distinct(
            array(*(substring("word", 1, length) for length in _STEM_LENGTHS))
        )
    )
    return (
        word_counts.withColumn("word", stems)
        .groupBy("word")
        .agg(
            array(
                *(count_if(col("toxic")[fold] > 0) for fold in range(_NUM_FOLDS + 1))
            ).alias("toxic"),
            array(
                *(F.sum(col("ordinary")[fold]) for fold in range(_NUM_FOLDS + 1))
            ).alias("ordinary"),
        )
    )


def _find_hard_negatives(
    word_counts: DataFrame, toxic_words: Sequence[Sequence[str]]
) -> list[list[str]]:
    """Find, per fold, the most frequent non-toxic word containing each matchable fragment of a toxic word."""

    def iter_fragments(word: str) -> Iterator[bytes]:
        entry = _SEPARATOR + word.encode() + _SEPARATOR
        return (
            entry[start:stop]
            for start in range(len(entry))
            for stop in range(start + _MIN_MATCH_BYTES, len(entry) + 1)
        )

    def match_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic_word_sets = [set(words) for words in toxic_words]
        toxic_fragments = [
            {fragment for word in words for fragment in iter_fragments(word)}
            for words in toxic_words
        ]
        all_fragments = set().union(*toxic_fragments)
        best_matches = {}
        for batch in batches:
            for word, counts in zip(
                batch["word"].to_pylist(),
                batch["ordinary"].to_numpy(zero_copy_only=False),
            ):
                for fragment in _shared(
                    _SEPARATOR + word.encode() + _SEPARATOR, all_fragments
                ):
                    for fold, count in enumerate(counts.tolist()):
                        if (
                            count
                            and fragment in toxic_fragments[fold]
                            and word not in toxic_word_sets[fold]
                        ):
                            best_matches[fold, fragment] = max(
                                (count, word),
                                best_matches.get((fold, fragment), (0, "")),
                            )
        if best_matches:
            columns = zip(*((*key, *value) for key, value in best_matches.items()))
            yield pa.record_batch(
                list(map(pa.array, columns)), ["fold", "fragment", "uses", "word"]
            )

    schema = "fold long, fragment binary, uses long, word string"
    candidates = word_counts.select("word", "ordinary").mapInArrow(
        match_fragments, schema
    )
    most_frequent = candidates.groupBy("fold", "fragment").agg(
        F.max(struct("uses", "word"))["word"].alias("word")
    )
    negatives = sorted(set(most_frequent.select("fold", "word").collect()))
    return [
        [word for word_fold, word in negatives if word_fold == fold]
        for fold in range(len(toxic_words))
    ]


def _shared(entry: bytes, fragments: set[bytes]) -> Iterator[bytes]:
    for start in range(len(entry) - _MIN_MATCH_BYTES + 1):
        stop = start + _MIN_MATCH_BYTES
        while stop <= len(entry) and entry[start:stop] in fragments:
            yield entry[start:stop]
            stop += 1


def _compute_out_of_fold_features(
    examples: DataFrame, fold_dicts: Sequence[Dictionaries]
) -> DataFrame:
    """Return each example's label and features, using the dictionaries trained with its fold held out."""

    def compute_features(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, rows in batch.groupby("fold"):
                yield pd.DataFrame(
                    {
                        "toxic": rows["toxic"],
                        "features": list(fold_dicts[fold].features(rows["text"])),
                    }
                )

    return examples.mapInPandas(compute_features, "toxic int, features array<double>")


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.3
) -> np.ndarray:
    """Fit L2-regularised weights with Newton's method, capping the step size to avoid overshooting."""
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + l2_penalty * weights
        )
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
