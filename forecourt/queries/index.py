"""Query discovery by function name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from forecourt.queries import (
    audits,
    build,
    dealers,
    features,
    leads,
    market,
    models,
    publishing,
    storage,
    streams,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every function in the query modules with the signature ``(spark, data_dir)``, keyed by name."""
    modules = (
        audits,
        build,
        dealers,
        features,
        leads,
        market,
        models,
        publishing,
        storage,
        streams,
        text,
    )
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if list(signature(function).parameters) == ["spark", "data_dir"]
    }
