"""Write string records to an external key-value store that accepts one item at a time."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, max_by, struct

from forecourt.sources.files import Folder
from forecourt.sources.versions import VersionLog

Item = dict[str, str]

# Opens a connection to the store and yields a function that puts one item. It is called once per
# task on the executor, so it must be picklable. A put overwrites the whole record for its key.
WriterFactory = Callable[[], AbstractContextManager[Callable[[Item], None]]]


def push_items(df: DataFrame, open_writer: WriterFactory) -> None:
    """Write each row as a mapping of column names to string values, omitting nulls.

    A failed put fails the task, so Spark retries it and raises once retries are exhausted. Retries and
    reruns are idempotent as long as ``df`` has one row per key.
    """

    def write_partition(partition: Iterable[Row]) -> None:
        with open_writer() as put:
            for row in partition:
                put(
                    {
                        name: value
                        for name, value in row.asDict().items()
                        if value is not None
                    }
                )

    df.select(*(col(name).cast("string") for name in df.columns)).foreachPartition(
        write_partition
    )


class FolderStore:
    """A key-value store backed by a shared folder, for dry runs.

    Each connection logs its puts to a separate file. Reads return the latest item for each key.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self.spark = spark
        self.key = key
        self._sessions = VersionLog(spark, path)
        self._log = Folder(spark, f"{path}/puts")
        self._log.create()

    def writer(self) -> WriterFactory:
        """Return a writer factory whose puts take precedence over those of all earlier writers."""
        session_id = (self._sessions.latest() or {"session": 0})["session"] + 1
        self._sessions.commit([], session=session_id)
        log_uri = self._log.uri

        # Closures are pickled by value, so the executors do not need this package installed.
        @contextmanager
        def connect() -> Iterator[Callable[[Item], None]]:
            fs, folder = FileSystem.from_uri(log_uri)
            file_name = f"{uuid4().hex}.json"
            put_counter = count()
            with fs.open_output_stream(
                f"{folder}/.{file_name}", buffer_size=1 << 20
            ) as stream:

                def put(item: Item) -> None:
                    entry = {
                        "session": session_id,
                        "put_no": next(put_counter),
                        "item": item,
                    }
                    stream.write(f"{json.dumps(entry)}\n".encode())

                yield put
            fs.move(f"{folder}/.{file_name}", f"{folder}/{file_name}")

        return connect

    def read(self) -> DataFrame:
        """Return the latest record per key as the key column and ``item``, a string-to-string map."""
        puts = self.spark.read.json(
            self._log.path, "session long, put_no long, item map<string, string>"
        )
        latest_item = max_by("item", struct("session", "put_no"))
        return puts.groupBy(col("item")[self.key].alias(self.key)).agg(
            latest_item.alias("item")
        )
