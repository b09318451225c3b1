"""A commit log for atomic writes with optimistic concurrency control.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed job loses the data.
Here, each write goes to its own directory and is then committed by adding a small numbered record to
``_versions``. There are no bulk renames or deletes, so readers of the previous version are unaffected and
commits are as cheap on an object store as on a file system. A write based on a given version must claim
the next version number, so it fails if another writer commits first.
"""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from forecourt.sources.files import Folder

VersionRecord = dict[str, Any]

_DATA_PREFIX = "data-"


class VersionConflict(FileExistsError):
    """Raised when another writer has committed since the version a write was based on."""


class VersionLog:
    """The version history of the data stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._records = Folder(spark, f"{self.path}/_versions")

    def latest(self) -> VersionRecord | None:
        """Return the current version record, or ``None`` if nothing has been committed."""
        version = self._last_number()
        return (
            json.loads(self._records.read_text(_record_filename(version)))
            | {"number": version}
            if version
            else None
        )

    def current(self) -> VersionRecord:
        """Return the current version record, raising ``FileNotFoundError`` if there is none."""
        record = self.latest()
        if record is None:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        return record

    def notes(self) -> dict[str, Any]:
        """Return the current version's writer-supplied commit metadata, or an empty dict if there is none."""
        return (self.latest() or {}).get("notes", {})

    def new_folder(self) -> str:
        """Generate a unique directory name, relative to ``path``, for the next version's data."""
        return f"{_DATA_PREFIX}{uuid4().hex[:12]}"

    def commit(
        self, folders: list[str], *, after: int | None = None, **metadata: Any
    ) -> None:
        """Atomically commit ``folders`` and ``metadata`` as the current version.

        ``after`` is the base version number, or 0 for the first commit. It must still be the current version.
        """
        version = (self._last_number() if after is None else after) + 1
        try:
            self._records.create_text(
                _record_filename(version), json.dumps({"folders": folders, **metadata})
            )
        except FileExistsError as error:
            raise VersionConflict(
                f"Another writer has stored version {version} of {self.path}"
            ) from error

    def superseded(self) -> list[str]:
        """List superseded and uncommitted data directories. Clean them up only while no job is running."""
        active_folders = (self.latest() or {}).get("folders", [])
        names = Folder(self.spark, self.path).names()
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith(_DATA_PREFIX) and name not in active_folders
        ]

    def _last_number(self) -> int:
        filename = self._records.last_name(".json")
        return 0 if filename is None else int(filename.removesuffix(".json"))


def _record_filename(version: int) -> str:
    return f"{version:010d}.json"
