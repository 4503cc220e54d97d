"""Intermediate tables and files in the cluster's shared folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

from chirpstream.session import new_run_dir


class Workspace:
    """Tables that a job writes once and reads several times.

    They lie under ``spark.checkpoint.dir``, so a lost executor costs no recomputation and no plan
    grows with the number of steps.
    """

    def __init__(self, like: DataFrame, name: str):
        self.spark = like.sparkSession
        self.folder = new_run_dir(self.spark, name)
        self._tables = 0

    def keep(self, frame: DataFrame, row_group_bytes: int = 128 << 20) -> DataFrame:
        """Write ``frame`` and return a DataFrame that reads what was written.

        Each task holds a row group in memory; long arrays are better written in smaller ones.
        """
        self._tables += 1
        path = f"{self.folder}/table-{self._tables}"
        frame.write.option("parquet.block.size", row_group_bytes).parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given by URI, for tasks that write files themselves."""
    return fs.FileSystem.from_uri(uri)
