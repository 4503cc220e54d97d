"""Readers for the stored tables the jobs start from.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``post_messages``  - the posts topic as landed: kafka_partition,
  kafka_offset, topic, value (bytes), arrived_at;
* ``archive_lines``  - collector archive lines: file_name, line_no, line;
* ``track_phrases``  - tracked phrases: phrase_id, phrase, added_at, removed_at;
* ``lang_batches``, ``tag_batches``, ``client_batches`` - per-batch counts of
  earlier runs: stream_id, batch_id, batch_time, key column, count;
* ``trend_rows``     - per-occurrence trend history of earlier runs:
  stream_id, batch_id, minutes, hashtags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Key column of each batch-count history table, by dimension name.
HISTORY_TABLES = {
    "lang": ("lang_batches", "lang"),
    "hashtags": ("tag_batches", "hashtags"),
    "source": ("client_batches", "source"),
}
DIMENSIONS = ["lang", "hashtags", "source"]


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def fills_all_cores(df: DataFrame) -> bool:
    """Whether a scan has rows for a task on every core, and for half of its splits.

    A row group is read by one task, whatever the number of splits its file is cut into, so the tasks
    that get rows are counted, which reads file footers only.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    return splits >= cores and df.select(F.spark_partition_id()).distinct().count() >= max(cores, splits // 2)


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread the rows of a scan if too few tasks would read them.

    Decoding a message costs far more than reading it.  A scan whose row groups are about as large as
    its splits, or smaller, is left as it is once it has rows for every core.
    """
    return df if fills_all_cores(df) else df.repartition(spread_tasks(df))


def spread_tasks(df: DataFrame) -> int:
    """Over how many tasks to spread a scan: one for each core, and for each split of a larger one.

    Splits have a bounded size, so what a task gets does not grow with the table.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions())


def post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed posts topic, spread over all cores for decoding."""
    return spread_small_scan(read_table(spark, tables_dir, "post_messages"))


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector archive lines, spread over all cores for decoding."""
    return spread_small_scan(read_table(spark, tables_dir, "archive_lines"))


def track_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracked phrases of the collector, with when tracking began and stopped."""
    return read_table(spark, tables_dir, "track_phrases")


def batch_history(spark: SparkSession, tables_dir: str, dimension: str) -> DataFrame:
    """One batch-count history table with its key column renamed ``key``."""
    table, key = HISTORY_TABLES[dimension]
    return read_table(spark, tables_dir, table).withColumnRenamed(key, "key")


def trend_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend rows of earlier runs: one row per hashtag occurrence with its minute label."""
    return read_table(spark, tables_dir, "trend_rows")
