"""Phrase collocations: runs of words that occur together far more often than their parts would suggest.

They are chosen from the counts of :func:`forecourt.llm.phrase_counts.frequent_phrases`, which also says how odd
rows count. No phrases give no collocations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from forecourt.operators.joins import Lookup, left_join_lookups
from forecourt.session import get_shuffle_partitions

_MERGE_FAN_IN = 64


def score_collocations(phrases: DataFrame) -> DataFrame:
    """Score those of the frequent ``phrases`` that have two words or more and are no mere part of a longer one.

    Cutting a phrase that occurs ``count`` times among ``total_words`` into parts that occur ``left_count`` and
    ``right_count`` times has the ``score`` 1000 * count * total_words / (left_count * right_count), rounded down
    without error. The ``cut`` with the lowest score stands, and of several the one furthest left.
    """
    words, cut = split("phrase", " "), col("cut")
    cuts = phrases.filter((col("n_words") > 1) & ~col("is_part")).select(
        "lang",
        "phrase",
        "count",
        explode(sequence(lit(1), col("n_words") - 1)).alias("cut"),
    )
    parts = {
        "left": F.slice(words, 1, cut),
        "right": F.slice(words, cut + 1, size(words)),
    }
    cuts = cuts.withColumns(
        {side: array_join(part, " ") for side, part in parts.items()}
    )

    def counts_of(side: str) -> Lookup:
        return Lookup(
            phrases.select("lang", "phrase", "count").toDF(
                "lang", side, f"{side}_count"
            ),
            ["lang", side],
        )

    sizes = phrases.filter(col("n_words") == 0).select(
        "lang", col("count").alias("total_words")
    )
    counted = left_join_lookups(
        cuts, counts_of("left"), counts_of("right"), Lookup(sizes, ["lang"])
    )
    figures = "count", "total_words", "left_count", "right_count"
    count, total, left, right = (col(name).cast("decimal(19,0)") for name in figures)
    score = call_function("div", count * total * 1000, left * right).alias("score")
    weakest = F.min(struct(score, "cut", "left_count", "right_count")).alias("weakest")
    scored = counted.groupBy("lang", "phrase", "count", "total_words").agg(weakest)
    return scored.select("lang", "phrase", "count", "total_words", "weakest.*")


def top_collocations(scored: DataFrame, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases with their ``rank`` from 1: by score, then by count, ties in byte order.

    A language's phrases compete in heats first, so no task sorts a whole language.
    """

    def best(rows: DataFrame, *heat: Column) -> DataFrame:
        order = Window.partitionBy("lang", *heat).orderBy(
            desc("score"), desc("count"), "phrase"
        )
        return rows.withColumn("rank", row_number().over(order).cast("long")).filter(
            col("rank") <= top
        )

    heats = get_shuffle_partitions(scored.sparkSession)
    while heats > 1:
        scored = best(scored, pmod(xxhash64("phrase"), lit(heats)))
        heats = -(-heats // _MERGE_FAN_IN)
    return best(scored)
