"""Per-minute hashtag counts kept current as posts stream in.

A stateful streaming aggregation counts trend events per (minute label,
tag) with no watermark: no post is ever too late, and a post days late
still adds to its creation minute.  In update mode each micro-batch emits
only the (minute, tag) rows whose totals changed; ``MinuteCountUpserter``
merges them into a Parquet table partitioned by the day part of the label,
rewriting only the days those rows touch.

The state holds one row per (minute, tag) ever seen, so its size follows
the time span times the tag vocabulary, not the number of posts.  For large
states, use the RocksDB state store provider (set by
:func:`use_rocksdb_state`).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstream.sources.folders import make_folder

TABLE_SCHEMA = "minutes STRING, hashtags STRING, cnt BIGINT, day_label STRING"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


@contextmanager
def state_stores_for_cores(spark: SparkSession) -> Iterator[None]:
    """Streams started inside get at most two state stores for each core.

    A stream keeps one store for each shuffle partition.  Every batch opens and commits all of them,
    which takes longer than counting where there are many more stores than cores.  The number stays
    with the stream's checkpoint.
    """
    key = "spark.sql.shuffle.partitions"
    given = spark.conf.get(key)
    spark.conf.set(key, str(min(int(given), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, given)


# Minute labels as collectors write them: "Mon Mar 02 13:07" or "2026-03-02T13:07".
_KNOWN_LABEL = r"^([A-Z][a-z]{2} [A-Z][a-z]{2} \d\d|\d{4}-\d\d-\d\dT?) ?\d\d:"


def day_label(minutes) -> F.Column:
    """The day part of a minute label, which names its partition.

    Posts of many weeks may arrive together, and a partition for each of their hours would make
    more than a thousand tiny files.  Labels come from free text; all that are not a time share the partition
    ``other``, so no partition value is blank and their number is bounded.
    """
    return F.when(minutes.rlike(_KNOWN_LABEL), F.substring(minutes, 1, 10)).otherwise(F.lit("other"))


def create_table(spark: SparkSession, path: str) -> None:
    """Create the empty table folder, if missing, so the first merge can read it."""
    make_folder(spark, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The maintained per-minute counts table."""
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


@dataclass
class MinuteCountUpserter:
    """``foreachBatch`` function merging changed (minute, tag) totals.

    For every day a batch touches, the day's rows are rebuilt as the stored
    rows minus the changed keys plus the new totals, materialised once with
    ``checkpoint()`` (cutting the lineage that still reads the old files),
    and written over that day's partition only.  Where none of the days is
    stored yet, the new totals are written as they are.  Rerunning a batch
    writes the same totals again, so the table is unaffected.
    """

    path: str

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        # Every action on ``updates`` would run the stateful aggregation
        # again; the batch is persisted and counted once, so the state store
        # of each partition is loaded and committed exactly once.
        changed = updates.select(
            "minutes", "hashtags", "cnt", day_label(F.col("minutes")).alias("day_label")
        ).persist()
        try:
            if changed.count() == 0:
                return
            days = [r[0] for r in changed.select("day_label").distinct().collect()]
            stored = read_table(spark, self.path).where(F.col("day_label").isin(days))
            merged = changed
            if not stored.isEmpty():
                kept = stored.join(changed.select("minutes", "hashtags"), ["minutes", "hashtags"], "left_anti")
                merged = kept.unionByName(changed).checkpoint(eager=True)
            (
                # A file per touched day.  Streams with state run without adaptive execution,
                # which ignores rebalance hints: every task would write a file for every day.
                merged.repartition("day_label")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("day_label")
                .parquet(self.path)
            )
        finally:
            changed.unpersist()


def minute_count_writer(records: DataFrame, table: str, checkpoint: str, lang: str = "en"):
    """The stream keeping ``table`` current from topic ``records``.

    Returns the ``DataStreamWriter``; the caller picks the trigger and
    starts it.  Restarting on the same checkpoint resumes after the last
    committed batch, with the per-(minute, tag) totals restored from state.
    """
    from chirpstream.operators import posts as post_ops

    create_table(records.sparkSession, table)
    events = post_ops.trend_events(post_ops.decode_posts(records), lang)
    counts = events.groupBy("minutes", "hashtags").agg(F.count(F.lit(1)).alias("cnt"))
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(MinuteCountUpserter(table))
        .option("checkpointLocation", checkpoint)
    )
