"""Quoting for externally supplied column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name; plain ``col`` would parse a dot as nested field access."""
    return col("`" + name.replace("`", "``") + "`")
