"""Language detection for short phrases, using naive Bayes over character trigrams.

Trigrams are hashed into a fixed number of features, so the model size does not grow with the
training data and inference needs no join or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    lit,
    regexp_extract_all,
    replace,
    when,
)

from forecourt.functions.missing import all_not_null
from forecourt.functions.text import upper_case
from forecourt.sources.scratch import materialise
from forecourt.sources.versions import VersionLog

UNKNOWN = "Unknown"


@dataclass(frozen=True)
class LanguageDetector:
    """A fitted language classifier, with the ``languages`` and ``alphabet`` seen in training."""

    languages: tuple[str, ...]
    alphabet: str
    model: NaiveBayesModel | None

    @classmethod
    def fit(cls, phrases: DataFrame, num_features: int = 1 << 14) -> LanguageDetector:
        """Train on the rows that have a non-null ``phrase`` and ``lang`` and are not ``held_out``.

        Trigrams that hash to the same bucket share a weight. The model has ``num_features`` weights per language.
        The default suits a few languages in one script; increase it for many scripts.
        """
        train_df = phrases.filter(~col("held_out") & all_not_null("phrase", "lang"))
        # Extract trigrams once per distinct word, weighted by its count, rather than once per phrase.
        words = train_df.select("lang", explode(_words(col("phrase"))).alias("word"))
        vocabulary = materialise(words.groupBy("lang", "word").count(), "vocabulary")
        letters = vocabulary.select(
            "lang",
            explode(regexp_extract_all("word", lit(r"\p{L}"), 0)).alias("letter"),
        )
        languages, alphabet = map(
            sorted, letters.agg(collect_set("lang"), collect_set("letter")).first()
        )
        if not alphabet:
            return cls((), "", None)

        indexed_df = vocabulary.withColumn(
            "_language", array_position(lit(languages), col("lang")) - 1
        )
        estimator = NaiveBayes(
            featuresCol="_slots",
            labelCol="_language",
            weightCol="count",
            predictionCol="_choice",
        )
        model = (
            estimator.setRawPredictionCol("")
            .setProbabilityCol("")
            .fit(_with_hashed_trigrams(indexed_df, "word", num_features))
        )
        return cls(tuple(languages), "".join(alphabet), model)

    def detect(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``detected_lang``, which is ``Unknown`` if the text contains no letter seen in training."""
        if self.model is None:
            return df.withColumn("detected_lang", lit(UNKNOWN))
        has_known_letter = _fold_case(col(column)).rlike(f"[{self.alphabet}]")
        language = get(lit(list(self.languages)), col("_choice").cast("int"))
        detected_lang = when(has_known_letter, language).otherwise(UNKNOWN)
        hashed_df = _with_hashed_trigrams(df, column, self.model.numFeatures)
        return self.model.transform(hashed_df).select(
            *df.columns, detected_lang.alias("detected_lang")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the detector to ``path``, replacing the current version."""
        version_log = VersionLog(spark, path)
        folders = [] if self.model is None else [version_log.new_folder()]
        for folder in folders:
            self.model.save(f"{path}/{folder}")
        version_log.commit(folders, languages=self.languages, alphabet=self.alphabet)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageDetector:
        """Load the detector saved at ``path``."""
        metadata = VersionLog(spark, path).current()
        model = (
            NaiveBayesModel.load(f"{path}/{metadata['folders'][0]}")
            if metadata["folders"]
            else None
        )
        return cls(tuple(metadata["languages"]), metadata["alphabet"], model)


def _fold_case(text: Column) -> Column:
    """Fold to upper case, since lowercasing would not make ``weiß`` and ``WEISS`` equal."""
    return replace(upper_case(text), lit("ẞ"), lit("SS"))


def _words(text: Column) -> Column:
    return regexp_extract_all(_fold_case(text), lit(r"[\p{L}\p{M}]+"), 0)


def _with_hashed_trigrams(df: DataFrame, column: str, num_features: int) -> DataFrame:
    """Add hashed character trigram counts. Words are padded with spaces to mark their boundaries."""
    padded_text = concat_ws(" ", lit(""), _words(col(column)), lit(""))
    trigrams = regexp_extract_all(padded_text, lit("(?=(.[^ ].))"), 1)
    hashing_tf = HashingTF(
        inputCol="_trigrams", outputCol="_slots", numFeatures=num_features
    )
    return hashing_tf.transform(df.withColumn("_trigrams", trigrams))
