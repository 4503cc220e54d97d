"""Maintenance transforms of the batch-count history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_identical_rows(history: DataFrame) -> DataFrame:
    """Rows identical in every column kept once; all others kept."""
    return history.dropDuplicates()


def batch_audit(histories: dict[str, DataFrame]) -> DataFrame:
    """Summary per dimension and run of stored batch-count rows.

    ``repeated_batches`` counts batches in which some key occurs in more
    than one row, the trace a restart leaves when it appends a batch again.
    All three levels are aggregations with partial (map-side) combining, so
    a run holding most of the rows is still summarised in parallel.
    """
    stacked = reduce(
        DataFrame.unionByName,
        [
            t.select(F.lit(d).alias("dimension"), "stream_id", "batch_id", "batch_time", "key")
            for d, t in histories.items()
        ],
    )
    per_key = stacked.groupBy("dimension", "stream_id", "batch_id", "key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("batch_time").alias("first_time"),
        F.max("batch_time").alias("last_time"),
    )
    per_batch = per_key.groupBy("dimension", "stream_id", "batch_id").agg(
        F.sum("rows").alias("rows"),
        F.max(F.col("rows") > 1).alias("repeated"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    return per_batch.groupBy("dimension", "stream_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.min("first_time").alias("first_batch_time"),
        F.max("last_time").alias("last_batch_time"),
        F.count(F.when(F.col("repeated"), F.lit(1))).alias("repeated_batches"),
    )
