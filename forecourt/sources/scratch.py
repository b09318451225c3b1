"""Materialise intermediate results in the shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from forecourt.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared folder for intermediate results, and use it as Spark's checkpoint directory if unset.

    The folder must be configured unless the session is local, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="forecourt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint folder, grouped by application for easier cleanup."""
    return _make_unique_path(_get_application_folder(spark), purpose)


def materialise(rows: DataFrame, purpose: str = "rows") -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to the checkpoint folder and reading back.

    Unlike an RDD checkpoint, the Parquet copy supports column pruning and has a known size. Inside a
    :func:`workspace`, it is deleted when the workspace exits.
    """
    return _write_and_reload(_get_current_folder(rows.sparkSession), rows, purpose)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a context whose intermediate results are deleted on exit.

    Yields a variant of :func:`materialise` for results that must outlive the context.
    """
    parent_folder = _get_current_folder(spark)
    with Folder(spark, parent_folder).temporary_child() as workspace_folder:
        token = _workspace.set(workspace_folder)
        try:
            yield partial(_write_and_reload, parent_folder)
        finally:
            _workspace.reset(token)


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary folder under the checkpoint folder and delete it on exit."""
    return Folder(spark, _get_current_folder(spark)).temporary_child()


def ensure_materialised(rows: DataFrame, purpose: str = "rows") -> DataFrame:
    """Materialise ``rows`` for repeated reads in a stable order, unless it is already an unshuffled file scan."""
    return rows if is_unshuffled_scan(rows) else materialise(rows, purpose)


def with_row_positions(rows: DataFrame, purpose: str = "rows") -> DataFrame:
    """Add each row's Parquet path hash (``file``) and row index (``place``), materialising derived rows first.

    The pair is unique even for duplicate rows. Unlike a task-generated ID, it is stable across jobs,
    regardless of how the files are split among the available executors.
    """
    parquet_df = (
        rows if _is_deterministic_parquet_scan(rows) else materialise(rows, purpose)
    )
    metadata = parquet_df.metadataColumn("_metadata")
    return parquet_df.select(
        "*",
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("place"),
    )


def is_unshuffled_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` derives from a single file-based table through row-wise transformations only."""
    return (
        _find_file_relation(rows, "Project", "Filter", "Generate", "SubqueryAlias")
        is not None
    )


def _is_deterministic_parquet_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a deterministic scan of one Parquet table that reads each row at most once."""
    relation = _find_file_relation(rows, "Project", "Filter", "SubqueryAlias")
    plan = rows._jdf.queryExecution().analyzed()
    return (
        relation is not None
        and relation.fileFormat().toString() == "Parquet"
        and plan.deterministic()
        and plan.metadataOutput().nonEmpty()
        and len(relation.inputFiles()) == len(rows._jdf.inputFiles())
    )


def _find_file_relation(rows: DataFrame, *allowed_nodes: str) -> JavaObject | None:
    """Return the file relation of ``rows`` if the plan has only ``allowed_nodes`` above it, otherwise ``None``."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in allowed_nodes:
        plan = plan.child()
    if (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().getClass().getSimpleName() == "HadoopFsRelation"
    ):
        return plan.relation()
    return None


def _get_application_folder(spark: SparkSession) -> str:
    return (
        f"{get_checkpoint_folder(spark)}/forecourt-{spark.sparkContext.applicationId}"
    )


def _get_current_folder(spark: SparkSession) -> str:
    return _workspace.get() or _get_application_folder(spark)


def _make_unique_path(folder: str, purpose: str) -> str:
    return f"{folder}/{purpose}-{uuid4().hex[:12]}"


def _write_and_reload(folder: str, rows: DataFrame, purpose: str) -> DataFrame:
    path = _make_unique_path(folder, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
