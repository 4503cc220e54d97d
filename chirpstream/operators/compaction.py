"""Keeping the stored batch-count history free of repeated rows and small files.

The history is a catalog table partitioned by day.  Compaction writes only the days that need it and
repoints each with one catalog operation, so what it did stays: a second run finds nothing to do, and
a reader by name sees a day before or after, never a part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstream.operators.history import dedupe_identical_rows
from chirpstream.sources import catalog

#: Files of a day are joined when they could be fewer of this size.
FILE_BYTES = 128 << 20


def by_day(history: DataFrame) -> DataFrame:
    """The history with the UTC day of each batch, by which its table is partitioned."""
    return history.withColumn("day", F.to_date("batch_time"))


def import_history(spark: SparkSession, name: str, history: DataFrame, root: str, source: str) -> bool:
    """Make the table ``name`` of ``history``, rows as stored; returns whether that was needed.

    ``source`` says what the rows are.  A table made of the same source is left as it is, with
    everything that compaction did to it; one of another source makes way.
    """
    if catalog.table_property(spark, name, "source") == source:
        return False
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {catalog.quote(name)}")  # external: its files stay
    rows = by_day(history)
    catalog.create_partitioned(spark, name, rows, "day", root, {"source": source})
    catalog.swap_partitions(spark, name, rows, root)
    return True


def days_to_compact(table: DataFrame) -> DataFrame:
    """Days with rows identical in every column, or with more files than their size asks for."""
    columns = [F.col(c) for c in table.columns]
    repeated = table.groupBy(*columns).agg(F.count("*").alias("copies")).where("copies > 1").select("day")
    files = table.select("day", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).distinct()
    needed = F.greatest(F.lit(1), F.ceil(F.sum("bytes") / FILE_BYTES))
    scattered = files.groupBy("day").agg(F.count("*").alias("files"), needed.alias("needed")).where("files > 2 * needed")
    return repeated.union(scattered.select("day")).distinct()


def compact_history(spark: SparkSession, name: str, root: str) -> list[str]:
    """Compact the days of table ``name`` that need it, and return them."""
    table = spark.table(name)
    days = sorted(str(day) for (day,) in days_to_compact(table).collect())
    if days:
        rows = dedupe_identical_rows(table.where(F.col("day").isin(days)))
        catalog.swap_partitions(spark, name, rows, root)
    return days
