"""Tests for the invariants and failure recovery of the wide tables and the staged build."""

from __future__ import annotations

import pytest

from forecourt.plans.listing_tables import (
    build_training_table,
    build_inference_rows,
    build_training_rows,
)
from forecourt.plans.stages import STAGES, build_stage, build_stages
from forecourt.sources.tables import Table
from forecourt.sources.versions import VersionLog
from tests.failures import Stop, stopping
from tests.rows import (
    FULL_STOCK,
    PACK_5,
    PRODUCTS,
    make_contract_row,
    make_counter_row,
    days,
    snapshot,
    collect_sorted_tuples,
)

PERIOD = days(0, 9)


@pytest.fixture
def warehouse(warehouse_with):
    return warehouse_with(
        listing_snapshots=[
            snapshot("multiplied", vehicle_id=1, owner_correlation_id="c1"),
            snapshot("lower-case dealer", owner_correlation_id="c2"),
            snapshot("bare", on=5, published=4),
        ],
        event_counters=[
            make_counter_row("multiplied", 3, 2),
            make_counter_row("bare", 20, 7),
        ],
        vehicles=[{"vehicle_id": 1, "nb_options": count} for count in (1, 1, 2)],
        contracts=[
            make_contract_row("C1", PACK_5, 0, 9),
            make_contract_row("C1", FULL_STOCK, 0, 9),
            make_contract_row("c2", PACK_5, 0, 9),
        ],
        products=PRODUCTS,
    )


def get_latest_stage_versions(spark, output_dir):
    return {
        stage: VersionLog(spark, f"{output_dir}/{stage}").latest() for stage in STAGES
    }


def test_option_and_tier_joins_fan_out_and_leave_nulls_when_unmatched(
    warehouse, at_any_size
):
    training_df = build_training_rows(warehouse, PERIOD)
    assert len(training_df.columns) == 66
    assert collect_sorted_tuples(
        training_df, "reference", "nb_options", "niveau_pack", "nb_ic"
    ) == [
        ("bare", None, None, None),
        ("lower-case dealer", None, None, None),
        *(
            ("multiplied", count, tier, 2)
            for count in (1, 2)
            for tier in ("FA", "MOTO")
        ),
    ]


def test_extended_event_period_completes_late_outcome_windows(warehouse):
    training_df = build_training_rows(warehouse, PERIOD, event_period=days(0, 54))
    assert collect_sorted_tuples(training_df.filter("reference = 'bare'"), "nb_ic") == [
        (7,)
    ]


def test_inference_rows_match_training_rows_without_outcomes(warehouse):
    unlabelled_df = build_training_rows(warehouse, PERIOD).drop(
        "nb_ic", "nb_listing", "nb_detail"
    )
    assert collect_sorted_tuples(
        build_inference_rows(warehouse, PERIOD)
    ) == collect_sorted_tuples(unlabelled_df)


def test_interrupted_build_preserves_previous_table_version(spark, warehouse, tmp_path):
    previous_rows = collect_sorted_tuples(
        build_training_table(warehouse, PERIOD, str(tmp_path))
    )
    with stopping(VersionLog, "commit"), pytest.raises(Stop):
        build_training_table(warehouse, days(5, 9), str(tmp_path))
    assert collect_sorted_tuples(Table(spark, str(tmp_path)).read()) == previous_rows


def test_resume_skips_completed_stages_and_new_run_rebuilds_all(
    spark, warehouse, tmp_path
):
    with stopping(
        VersionLog,
        "commit",
        when=lambda version_log, *_, **__: version_log.path.endswith("leads_45d"),
    ):
        with pytest.raises(Stop):
            build_stages(warehouse, PERIOD, str(tmp_path))
    versions_at_failure = get_latest_stage_versions(spark, tmp_path)

    resumed_dfs = build_stages(warehouse, PERIOD, str(tmp_path))
    resumed_versions = get_latest_stage_versions(spark, tmp_path)
    assert [
        stage
        for stage in STAGES
        if resumed_versions[stage] != versions_at_failure[stage]
    ] == ["leads_45d", "build_training_table"]
    assert collect_sorted_tuples(
        resumed_dfs["build_training_table"]
    ) == collect_sorted_tuples(build_training_rows(warehouse, PERIOD))

    rebuilt_dfs = build_stages(warehouse, PERIOD, str(tmp_path))
    assert all(
        version != resumed_versions[stage]
        for stage, version in get_latest_stage_versions(spark, tmp_path).items()
    )
    assert {stage: collect_sorted_tuples(df) for stage, df in rebuilt_dfs.items()} == {
        stage: collect_sorted_tuples(df) for stage, df in resumed_dfs.items()
    }


def test_stages_from_different_period_are_not_reused(warehouse, tmp_path):
    build_stages(warehouse, PERIOD, str(tmp_path), through=1)
    stage_dfs = build_stages(warehouse, days(5, 9), str(tmp_path), through=1)
    assert collect_sorted_tuples(stage_dfs["listing_cohort"], "reference") == [
        ("bare",)
    ]


def test_unknown_stage_error_includes_stage_name(warehouse, tmp_path):
    with pytest.raises(ValueError, match="no stage 'cohort'"):
        build_stage(warehouse, PERIOD, "cohort", str(tmp_path))
