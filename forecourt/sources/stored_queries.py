"""Run parameterized SQL queries against the warehouse."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from forecourt.sources.schemas import TABLES
from forecourt.sources.warehouse import Warehouse


def run_query(
    warehouse: Warehouse, query: str, params: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a single SQL statement, binding each ``:name`` marker to ``params["name"]``.

    Input tables referenced by the query are registered as temporary views. Parameters are bound as literals
    rather than interpolated, which prevents SQL injection. A missing parameter raises an error.
    """
    for table in TABLES:
        if re.search(rf"\b{table}\b", query, re.IGNORECASE):
            warehouse[table].createOrReplaceTempView(table)
    return warehouse.spark.sql(query, args=dict(params or {}))
