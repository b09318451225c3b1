"""Tests that approximate aggregates stay within their error bounds and iterative jobs match brute-force results."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import ceil, floor, log, prod
from random import Random

import pytest
from pyspark.sql.functions import col, when

from forecourt.operators.components import connected_components
from forecourt.operators.factors import fit_factors
from forecourt.operators.stability import compute_stability_indexes
from forecourt.queries import build, leads, market, text
from forecourt.reports.audits import find_frequent_values
from tests.comparing import connect
from tests.messy import generate_messy_tables
from tests.rows import collect_sorted_tuples, write_tables
from tests.tuning import settings


@pytest.fixture(scope="module", params=["sample", "messy"])
def tables(request, data_dir, tmp_path_factory):
    return (
        data_dir
        if request.param == "sample"
        else write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables(2))
    )


def run_duckdb_query(tables_dir, query):
    with connect(tables_dir) as connection:
        return connection.sql(query).fetchall()


def is_near_quantile(estimate, values, quantile, tolerance):
    sorted_values, count = sorted(values), len(values)
    min_rank = max(1, floor((quantile - tolerance) * count))
    max_rank = min(count, ceil((quantile + tolerance) * count) + 1)
    return estimate in sorted_values[min_rank - 1 : max_rank]


def test_listing_reach(spark, tables):
    exact_counts = run_duckdb_query(
        tables,
        f"""SELECT metric, ifnull(month_name, 'all'), count(*), count(DISTINCT classified_ref)
        FROM (SELECT *, strftime(date_snapshot, '%Y-%m') AS month_name FROM ({build.VALID_COUNTERS_SQL}))
        WHERE classified_ref IS NOT NULL AND date_snapshot IS NOT NULL
        GROUP BY metric, ROLLUP (month_name) ORDER BY ALL""",
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact_counts
    ]
    assert collect_sorted_tuples(market.approx_listing_reach(spark, tables)) == expected


def test_outcome_quantiles(spark, tables):
    select_list = "vehicle_category, list(nb_ic), list(nb_listing), list(nb_detail)"
    query = (
        f"SELECT {select_list} FROM ({leads.OUTCOMES_WITH_ATTRIBUTES_SQL}) GROUP BY ALL"
    )
    values_by_group = {
        (category, metric): values
        for category, *counts in run_duckdb_query(tables, query)
        for metric, values in zip(("lead", "impression", "detail"), counts)
    }
    for category, metric, count, *estimates in leads.approx_outcome_quantiles(
        spark, tables
    ).collect():
        values = values_by_group.pop((category, metric))
        assert count == len(values)
        assert all(
            is_near_quantile(estimate, values, q, 0.005)
            for estimate, q in zip(estimates, (0.5, 0.9, 0.99))
        )
    assert not values_by_group


def test_asking_price_index(spark, tables):
    prices_by_trim = defaultdict(list)
    prices_by_model = defaultdict(list)
    query = """SELECT lower(vehicle_make), lower(vehicle_model), lower(vehicle_commercial_name),
        lower(ifnull(vehicle_trim_level, '')), price FROM listing_snapshots WHERE f_status_online AND price > 0"""
    for *trim_key, price in run_duckdb_query(tables, query):
        if None not in trim_key:
            prices_by_trim[tuple(trim_key)].append(float(price))
            prices_by_model[tuple(trim_key[:3])].append(float(price))

    for (
        *trim_key,
        count,
        model_price,
        trim_price,
        price_index,
    ) in market.approx_trim_asking_index(spark, tables).collect():
        trim_prices = prices_by_trim.pop(tuple(trim_key))
        model_prices = prices_by_model[tuple(trim_key[:3])]
        assert (count, model_price) == (
            len(trim_prices),
            pytest.approx(sum(model_prices) / len(model_prices), rel=1e-12),
        )
        assert is_near_quantile(trim_price, trim_prices, 0.5, 0.01)
        assert price_index == trim_price / (model_price + 0.000001)
    assert not prices_by_trim


def test_finds_frequent_values_regardless_of_partition_distribution(spark):
    row_id = col("id")
    value = (
        when(row_id < 1000, "at the start")
        .when(row_id >= 99_001, "just too rare")
        .when(row_id % 90 == 0, "spread thin")
        .otherwise(row_id.cast("string"))
    )
    frequent_df = find_frequent_values(
        spark.range(100_000, numPartitions=7).select(value.alias("key")), "key", 0.01
    )
    assert collect_sorted_tuples(frequent_df) == [
        ("key", "at the start", 1000, 100_000),
        ("key", "spread thin", 1089, 100_000),
    ]


def reference_factors(rows, features, num_iterations):
    """Fit multiplicative factors in plain Python. Each row holds one category per feature, followed by the target."""
    target_mean = sum(row[-1] for row in rows) / len(rows)
    factors = [defaultdict(lambda: 1.0) for _ in features]
    result = {}
    for index in list(range(len(features))) * num_iterations:
        row_counts = Counter()
        actual = Counter()
        expected = Counter()
        for row in rows:
            row_counts[row[index]] += 1
            actual[row[index]] += row[-1]
            expected[row[index]] += target_mean * prod(
                other_factors[row[other_index]]
                for other_index, other_factors in enumerate(factors)
                if other_index != index
            )
        for category, row_count in row_counts.items():
            factor = factors[index][category] = (
                actual[category] / expected[category] if expected[category] else 0.0
            )
            result[features[index], category] = (
                row_count,
                actual[category],
                pytest.approx(factor, rel=1e-10),
            )
    return result


def test_lead_rate_factors(spark, tables):
    features = ["vehicle_make", "motor_type", "zip_prefix"]
    cleaned_query = text.cleaned_sql(leads.OUTCOMES_WITH_ATTRIBUTES_SQL)
    rows = run_duckdb_query(
        tables, f"SELECT {', '.join(features)}, nb_ic FROM ({cleaned_query})"
    )
    factor_rows = leads.lead_rate_factors(spark, tables).collect()
    assert {row[:2]: row[2:] for row in factor_rows} == reference_factors(
        rows, features, 10
    )


@pytest.mark.parametrize("targets", [(4, 0, 1, 0, 3), (0, 0, 0, 0, 0)])
def test_fit_factors_handles_null_and_zero_lead_categories(spark, at_any_size, targets):
    rows = list(
        zip(("a", "a", None, "dead", None), ("x", None, None, "alone", "x"), targets)
    )
    listings_df = spark.createDataFrame(rows, "make string, area string, leads long")
    factors_df = fit_factors(listings_df, ["make", "area"], "leads", 2)
    assert {row[:2]: row[2:] for row in factors_df.collect()} == reference_factors(
        rows, ["make", "area"], 2
    )


class TestStability:
    SCHEMA = "size double, kind string"

    def indexes(self, spark, training_rows, scoring_rows):
        input_dfs = (
            spark.createDataFrame(rows, self.SCHEMA)
            for rows in (training_rows, scoring_rows)
        )
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            return collect_sorted_tuples(
                compute_stability_indexes(*input_dfs, ["size"], ["kind"])
            )

    def index_of(self, *bins):
        """Return the expected population stability index (PSI), given (training, scoring) row counts per bin."""
        train_total, score_total = (
            sum(counts) + len(bins) / 2 for counts in zip(*bins)
        )
        proportions = [
            ((train_count + 0.5) / train_total, (score_count + 0.5) / score_total)
            for train_count, score_count in bins
        ]
        return pytest.approx(
            sum((s - t) * log(s / t) for t, s in proportions), abs=1e-12
        )

    def test_bins_are_right_inclusive_and_missing_values_share_a_bin(self, spark):
        # The bin edges are 1 (repeated six times), 2, 3 and 4.
        training_rows = [(size, "a") for size in (*[1.0] * 6, 2.0, 3.0, 4.0, 5.0, None)]
        scoring_rows = [
            (-9.0, "a"),
            (1.5, ""),
            (2.0, ""),
            (4.5, None),
            (99.0, None),
            (float("nan"), None),
            (None, None),
        ]
        assert self.indexes(spark, training_rows, scoring_rows) == [
            ("kind", 11, 7, 0, 4, 3, self.index_of((11, 1), (0, 2), (0, 4))),
            (
                "size",
                11,
                7,
                1,
                2,
                6,
                self.index_of((6, 1), (1, 2), (1, 0), (1, 0), (1, 2), (1, 2)),
            ),
        ]

    def test_index_is_null_for_empty_input(self, spark):
        assert self.indexes(spark, [], [(1.0, "a"), (2.0, "b")]) == [
            ("kind", 0, 2, 0, 0, 2, None),
            ("size", 0, 2, 0, 0, 1, None),
        ]
        assert self.indexes(spark, [], []) == [
            (name, 0, 0, 0, 0, 0, None) for name in ("kind", "size")
        ]


def test_connected_components_match_brute_force(spark, at_any_size):
    rng = Random(5)
    chain = rng.sample(range(1000, 2000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(4900, 5100)),
        (7, 7),
        (None, 8),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] * 2

    component_by_node = {}
    for edge in edges:
        merged = set().union(
            *(component_by_node.get(node, {node}) for node in edge if node is not None)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(
            connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b")
        )
        == expected
    )
