"""Replaying collector archive files as a stream of numbered lines.

New daily files are picked up while the query runs, in name order and a
bounded number per micro-batch.  Each batch numbers the lines of its files (a
file never spans two batches) and replaces its own partition of the output table, so a
restart from the checkpoint neither loses nor repeats a line.  The output
has the landed archive's shape, ``(file_name, line_no, line)``, so every
archive job runs on it unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chirpstream.sources.archive import read_archive_files, stream_archive_names
from chirpstream.streaming.history import stream_id_for, write_batch_partition

LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, stream_id STRING, batch_id BIGINT"


@dataclass
class ArchiveReplayWriter:
    """``foreachBatch`` function numbering and writing one batch of files."""

    root: str
    path: str
    stream_id: str

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        # As many names as the stream takes at a time.
        names = [row["file_name"] for row in batch_df.collect()]
        if names:
            lines = read_archive_files(batch_df.sparkSession, self.root, names=names)
            write_batch_partition(lines.withColumnRenamed("value", "line"), self.path, self.stream_id, batch_id)


def replay_archive_files(
    spark: SparkSession, root: str, out: str, checkpoint: str, max_files_per_trigger: int = 1
) -> DataStreamWriter:
    """The replay stream from archive folder ``root`` into table folder ``out``.

    Returns the ``DataStreamWriter``; the caller picks the trigger and
    starts it.
    """
    writer = ArchiveReplayWriter(root=root, path=out, stream_id=stream_id_for(checkpoint))
    return (
        stream_archive_names(spark, root, max_files_per_trigger)
        .writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
    )


def read_replayed(spark: SparkSession, out: str) -> DataFrame:
    """Lines written by the replay: ``(file_name, line_no, line)``."""
    return spark.read.schema(LINES_SCHEMA).parquet(out).select("file_name", "line_no", "line")
