"""Numbered files that tasks write themselves, in the order of a key, committed through a manifest.

A task writes each file under a temporary name that no other attempt uses and reports it as a row.
Spark keeps the rows of successful attempts only, so what a lost executor left behind is never
listed.  A second job gives the listed files their final names; it can be repeated.  Readers take
the manifest, written last, as the list of what exists.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstream.llm.storage import open_folder
from chirpstream.llm.text import frees_memory

MANIFEST = "shard int, part int, name string, temporary string, records long, items long, bytes long"


class ShardFiles:
    """The files of one task: a new one starts when the open one has reached ``roll_bytes``."""

    def __init__(self, folder: str, suffix: str, roll_bytes: int):
        self.store, self.path = open_folder(folder)
        self.suffix, self.roll_bytes = suffix, roll_bytes
        self.shard, self.rows, self._out = TaskContext.get().partitionId(), [], None

    def write(self, data: bytes, records: int, items: int = 0) -> None:
        """Append ``data``, which must not be split between files."""
        if self._out is None:
            name = f"shard-{self.shard:06d}-{len(self.rows):05d}{self.suffix}"
            self.rows.append([self.shard, len(self.rows), name, f".{name}.{uuid.uuid4().hex}", 0, 0, 0])
            self._out = self.store.open_output_stream(f"{self.path}/{self.rows[-1][3]}")
        self._out.write(data)
        for at, more in ((4, records), (5, items), (6, len(data))):
            self.rows[-1][at] += more
        if self.rows[-1][6] >= self.roll_bytes:
            self.close()

    def close(self) -> None:
        if self._out is not None:
            self._out.close()
            self._out = None

    def manifest(self) -> pa.RecordBatch:
        self.close()
        types = [pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array([row[i] for row in self.rows], kind) for i, kind in enumerate(types)]
        return pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in MANIFEST.split(", ")])


def write_shards(
    rows: DataFrame, key: str, order: list[str], folder: str, write: Callable[[Iterator[pa.RecordBatch], str], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """Sort ``rows`` by range of ``key``, let ``write`` make each range's files, and commit them.

    ``folder`` must be new and reachable from every executor.  Returns the manifest.
    """
    spark = rows.sparkSession
    store, path = open_folder(folder)
    store.create_dir(path)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(ranges, key).sortWithinPartitions(*order).mapInArrow(
        frees_memory(lambda batches: write(batches, folder)), MANIFEST
    ).write.parquet(f"{folder}/_written")

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for old, new in zip(batch["temporary"].to_pylist(), batch["name"].to_pylist(), strict=True):
                if store.get_file_info(f"{path}/{old}").type != fs.FileType.NotFound:
                    store.move(f"{path}/{old}", f"{path}/{new}")
            yield batch

    written = spark.read.schema(MANIFEST).parquet(f"{folder}/_written")
    written.mapInArrow(rename, MANIFEST).drop("temporary").write.parquet(f"{folder}/_manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a committed folder in the order of their key."""
    schema = MANIFEST.replace("temporary string, ", "")
    return spark.read.schema(schema).parquet(f"{folder}/_manifest")


def read_shards(files: DataFrame, read: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Let tasks read the listed files, a few files to a task."""
    tasks = max(1, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return files.repartition(tasks, F.col("name")).mapInArrow(read, schema)
