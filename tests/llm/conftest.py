"""Shared fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter

from tests.tuning import settings


@pytest.fixture(autouse=True)
def few_tasks(spark) -> Iterator[None]:
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def unmerged(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that results come from multiple tasks."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def plans_of(monkeypatch, capsys) -> Callable[..., str]:
    """Return a helper that captures the physical plans of a job's result and its intermediate Parquet writes."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    def capture_plans(job, *args) -> str:
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        job(*args).explain()
        return capsys.readouterr().out

    return capture_plans
