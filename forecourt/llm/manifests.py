"""Manifest-based commits for files written directly by tasks, safe against task failures and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from forecourt.sources.files import Folder
from forecourt.sources.tables import Table


class FileSet:
    """The files under ``<path>/files`` that are listed in the table ``<path>/manifest``.

    Each task attempt writes to unique file names and returns them as rows. Spark keeps the rows of one
    attempt per task, and the manifest is replaced atomically, so readers see either the complete new
    export or the previous one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.manifest = Table(spark, f"{path}/manifest")
        self._folder = Folder(spark, f"{path}/files")

    def prepare(self) -> str:
        """Create the task output directory and return its URI."""
        self._folder.create()
        return self._folder.uri

    def commit(self, written_files: DataFrame) -> DataFrame:
        """Evaluate ``written_files``, which lists each output ``file``, and store it as the manifest."""
        return self.manifest.replace(written_files)

    def one_per_task(self) -> DataFrame:
        """Return the manifest with each file's URI as ``address``, repartitioned to one file per task."""
        return one_per_task(
            self.manifest.read().withColumn(
                "address", concat(lit(f"{self._folder.uri}/"), "file")
            )
        )


def one_per_task(files: DataFrame) -> DataFrame:
    """Repartition so that each ``address`` has its own partition."""
    return files.repartitionByRange(max(files.count(), 1), "address")
