"""The main streaming job: posts topic -> history tables -> reports.

One Structured Streaming query reads the posts topic in fixed-interval
micro-batches.  ``foreachBatch`` decodes each batch once, appends the
language, hashtag, trend and client history (replacing the batch's own
partitions, so a replayed batch is not counted twice), quarantines
undecodable messages, and rewrites the four reports from a summary of earlier
history plus the batches since (``streaming.report_state``).  Progress is
checkpointed, so a restarted job resumes after the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpstream.operators import rankings
from chirpstream.operators.reports import reports_from_state
from chirpstream.sources.topic import read_topic_stream
from chirpstream.streaming.history import (
    COUNT_TABLES,
    TABLE_SCHEMAS,
    TREND_TABLE,
    HistoryWriter,
    stream_id_for,
)
from chirpstream.streaming.report_state import History, ReportState
from chirpstream.streaming.reports import ReportPublisher


@dataclass
class PipelineConfig:
    """Parameters of the stream job: 10-second batches, English tags, top 10/20/10 and five trend lines by default."""

    history_root: str
    checkpoint: str
    reports_root: str | None = None
    topic: str | None = "posts"
    # For a topic that another job publishes: how long records sent again by a
    # restart are recognised (see ``sources.topic.delivered_once``).
    once_within: str | None = None
    servers: str | None = None
    landed_topic: str | None = None
    # Seconds between triggers and length of the batch windows.
    interval_seconds: int = 10
    lang: str = "en"
    ks: dict[str, int] = field(default_factory=lambda: dict(rankings.CHART_K))
    trend_k: int = rankings.SUMMARY_K
    # Earlier history: frames with the stored columns, by "lang", "hashtags",
    # "source" (stream_id, batch_id, batch_time, key column, count) and
    # "trend" (stream_id, batch_id, minutes, hashtags).
    prior: dict[str, DataFrame] = field(default_factory=dict)
    max_per_trigger: int | None = None
    max_bytes_per_trigger: int | None = None
    available_now: bool = False
    catalog_prefix: str | None = "posts"
    # Summaries behind the reports; by default a folder per run next to the
    # history tables.
    state_root: str | None = None


def _stacked(tables: dict[str, DataFrame]) -> History:
    """The count tables as one, with a dimension, and the trend rows."""
    counts = [
        tables[table].select(F.lit(dimension).alias("dimension"), F.col(key).alias("key"), "count")
        for dimension, (table, key) in COUNT_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, counts), tables[TREND_TABLE].select("minutes", "hashtags")


class StreamPostAnalytics:
    """Builds and starts the main stream job."""

    def __init__(self, spark: SparkSession, config: PipelineConfig):
        self.spark = spark
        self.config = config
        self.stream_id = stream_id_for(config.checkpoint)
        self.publisher = (
            ReportPublisher(config.reports_root, prefix=config.catalog_prefix or "posts")
            if config.reports_root
            else None
        )
        self.state = ReportState(
            root=config.state_root or f"{config.history_root.rstrip('/')}/_report_state/{self.stream_id}",
            earlier=self._earlier_history,
            batches=self._own_batches,
        )
        self.writer = HistoryWriter(
            root=config.history_root,
            stream_id=self.stream_id,
            lang=config.lang,
            batch_seconds=config.interval_seconds,
            after_batch=self._refresh_reports if self.publisher else None,
            register_prefix=config.catalog_prefix,
        )

    def _earlier_history(self, spark: SparkSession) -> History:
        """All rows of other runs: the given tables and those stored next to this run."""
        stored = {t: self.writer.read(spark, t, this_run_only=False).where(F.col("stream_id") != self.stream_id) for t in TABLE_SCHEMAS}
        counts, trend = _stacked(stored)
        for dimension, frame in self.config.prior.items():
            if dimension == "trend":
                trend = trend.unionByName(frame.select("minutes", "hashtags"))
            else:
                key = COUNT_TABLES[dimension][1]
                counts = counts.unionByName(frame.select(F.lit(dimension).alias("dimension"), F.col(key).alias("key"), "count"))
        return counts, trend

    def _own_batches(self, spark: SparkSession, first: int, last: int) -> History:
        return _stacked({table: self.writer.read_batches(spark, table, first, last) for table in TABLE_SCHEMAS})

    def _refresh_reports(self, spark: SparkSession, batch_id: int) -> None:
        totals, cube = self.state.through(spark, batch_id)
        totals = totals.persist()  # each report ranks them
        try:
            self.publisher.publish(spark, reports_from_state(totals, cube, self.config.ks, self.config.trend_k))
        finally:
            totals.unpersist()

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch that comes from streaming state, which must not be read again for each table."""
        batch_df = batch_df.persist()
        try:
            batch_df.count()
            self.writer(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    def start(self) -> StreamingQuery:
        cfg = self.config
        records = read_topic_stream(
            self.spark,
            topic=cfg.topic,
            servers=cfg.servers,
            landed_path=cfg.landed_topic,
            max_per_trigger=cfg.max_per_trigger,
            max_bytes_per_trigger=cfg.max_bytes_per_trigger,
            once_within=cfg.once_within,
        )
        writer = (
            records.writeStream.foreachBatch(self._write_once if cfg.once_within else self.writer)
            .option("checkpointLocation", cfg.checkpoint)
            .queryName(f"post_analytics_{self.stream_id[:8]}")
        )
        writer = (
            writer.trigger(availableNow=True)
            if cfg.available_now
            else writer.trigger(processingTime=f"{cfg.interval_seconds} seconds")
        )
        return writer.start()

    def new_counts(self, spark: SparkSession) -> DataFrame:
        """This run's totals per dimension and key: ``(dimension, key, cnt)``."""
        parts = []
        for dimension, (table, key) in COUNT_TABLES.items():
            rows = self.writer.read(spark, table)
            parts.append(
                rows.groupBy(F.col(key).alias("key"))
                .agg(F.sum("count").cast("bigint").alias("cnt"))
                .select(F.lit(dimension).alias("dimension"), "key", "cnt")
            )
        return reduce(DataFrame.unionByName, parts)


def run_stream_post_analytics(spark: SparkSession, config: PipelineConfig) -> StreamingQuery:
    """Start the main job; the caller awaits or stops the returned query."""
    return StreamPostAnalytics(spark, config).start()
