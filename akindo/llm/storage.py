"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from akindo.sources.warehouse import new_run_root


def stored_at(frame: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write a table to a new folder under the session's checkpoint folder; the table read back, and its path."""
    path = new_run_root(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path), path


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a table and read it back, so that later steps don't redo it."""
    return stored_at(frame, label)[0]


class Passing:
    """A table that is stored for the length of a ``with`` block, and then removed."""

    def __init__(self, frame: DataFrame, label: str):
        self.spark = frame.sparkSession
        self.frame, self._path = stored_at(frame, label)

    def __enter__(self) -> DataFrame:
        return self.frame

    def __exit__(self, *error) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
