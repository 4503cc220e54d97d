"""Streaming jobs run over the landed topic or archive until it is consumed.

Each job here starts its Structured Streaming query with an
``availableNow`` trigger on a fresh run folder under the shared checkpoint
folder (``spark.checkpoint.dir``), waits until everything available has
been processed, and returns its output read back as a batch frame.  In
production the same writers run with a processing-time trigger instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstream import live
from chirpstream.operators import rankings
from chirpstream.operators.reports import REPORT_NAMES, REPORT_SCHEMA, build_reports, stack_reports
from chirpstream.plans import job
from chirpstream.plans.keywords import PHRASE_MATCH_CTES
from chirpstream.plans.topic import TOPIC_REFERENCE_CTES
from chirpstream.session import new_run_dir
from chirpstream.sources import tables
from chirpstream.sources.folders import make_folder
from chirpstream.sources.topic import publish, read_published, read_topic_stream, topic_values_as_text
from chirpstream.streaming.collector import CollectorWriter, archivable, archive_line
from chirpstream.streaming.history import COUNT_TABLES, TREND_TABLE, HistoryWriter, stream_id_for
from chirpstream.streaming.landing import POST_TABLE_SCHEMA, LandingWriter
from chirpstream.streaming.minute_counts import (
    minute_count_writer,
    read_table,
    state_stores_for_cores,
    use_rocksdb_state,
)
from chirpstream.streaming.pipeline import PipelineConfig, StreamPostAnalytics
from chirpstream.streaming.reports import ReportPublisher

# Bytes of the landed topic taken per micro-batch when replaying it.
LANDED_BYTES_PER_TRIGGER = 16 << 30


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_stream(
        spark,
        topic=None,
        landed_path=tables.table_path(tables_dir, "post_messages"),
        max_bytes_per_trigger=LANDED_BYTES_PER_TRIGGER,
    )


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _stored_batches(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One history table after the topic is streamed into it."""
    run = new_run_dir(spark, "history")
    checkpoint = f"{run}/checkpoint"
    writer = HistoryWriter(root=f"{run}/history", stream_id=stream_id_for(checkpoint), tables=(table,))
    _run(_topic_stream(spark, tables_dir).writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint))
    return writer.read(spark, table)


def _batch_counts(spark: SparkSession, tables_dir: str, dimension: str) -> DataFrame:
    """One row per 10-second window and key of a count table.

    A window that a trigger cut in two has a row in each micro-batch's
    partition; they are added up here.
    """
    table, key = COUNT_TABLES[dimension]
    rows = _stored_batches(spark, tables_dir, table)
    return rows.groupBy("batch_time", key).agg(F.sum("count").cast("bigint").alias("count"))


@job
def lang_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language history after the topic is streamed in 10-second batches."""
    return _batch_counts(spark, tables_dir, "lang")


@job
def hashtag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English ASCII hashtag history after the topic is streamed in 10-second batches."""
    return _batch_counts(spark, tables_dir, "hashtags")


@job
def source_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client history after the topic is streamed in 10-second batches."""
    return _batch_counts(spark, tables_dir, "source")


@job
def trend_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend rows (tag occurrences with their minute) after the topic is streamed."""
    return _stored_batches(spark, tables_dir, TREND_TABLE).select("batch_time", "minutes", "minute_ts", "hashtags")


@job
def stream_post_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main job over the topic, with the stored tables as earlier history.

    Returns this run's totals per dimension and key; the reports it
    refreshed after every batch are catalog tables ``posts_report_*``.
    """
    run = new_run_dir(spark, "post-analytics")
    prior = {d: tables.read_table(spark, tables_dir, t) for d, (t, _) in tables.HISTORY_TABLES.items()}
    config = PipelineConfig(
        history_root=f"{run}/history",
        checkpoint=f"{run}/checkpoint",
        reports_root=f"{run}/reports",
        topic=None,
        landed_topic=tables.table_path(tables_dir, "post_messages"),
        max_bytes_per_trigger=LANDED_BYTES_PER_TRIGGER,
        available_now=True,
        prior=prior | {"trend": tables.trend_rows(spark, tables_dir)},
        catalog_prefix=None,
    )
    job_ = StreamPostAnalytics(spark, config)
    job_.start().awaitTermination()
    return job_.new_counts(spark)


@job
def land_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed post table (partitioned by arrival date) with a reject table."""
    run = new_run_dir(spark, "land-posts")
    checkpoint = f"{run}/checkpoint"
    writer = LandingWriter(f"{run}/posts", f"{run}/rejects", stream_id_for(checkpoint))
    _run(_topic_stream(spark, tables_dir).writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint))
    landed = spark.read.schema(POST_TABLE_SCHEMA).parquet(make_folder(spark, f"{run}/posts"))
    return landed.select(
        "kafka_partition", "kafka_offset", "arrived_at", "id", "text", "lang", "source", "created_at", "hashtags"
    )


@job
def streaming_minute_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute tag counts maintained by a stateful update-mode stream."""
    run = new_run_dir(spark, "minute-counts")
    use_rocksdb_state(spark)
    table = f"{run}/table"
    records = _topic_stream(spark, tables_dir)
    stored = tables.read_table(spark, tables_dir, "post_messages")
    if not tables.fills_all_cores(stored):
        records = records.repartition(tables.spread_tasks(stored))  # decoding costs far more than reading
    with state_stores_for_cores(spark):
        _run(minute_count_writer(records, table, f"{run}/checkpoint"))
    return read_table(spark, table).select("minutes", "hashtags", "cnt")


@job
def kafka_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's records as text, written by an exactly-once file sink."""
    run = new_run_dir(spark, "topic-source")
    out = f"{run}/records"
    _run(
        topic_values_as_text(_topic_stream(spark, tables_dir))
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{run}/checkpoint")
    )
    return spark.read.parquet(out)


@job
def kafka_publish(spark: SparkSession, tables_dir: str, topic: str = "posts_out") -> DataFrame:
    """Every message value sent unkeyed to ``topic``, read back.

    Each record names the partition and offset it was read from, so that readers of a broker can
    leave out what a restart sent again.
    """
    run = new_run_dir(spark, "publish")
    landed = f"{run}/topics"

    def send(batch_df: DataFrame, batch_id: int) -> None:
        origin = F.concat_ws(":", "topic", "kafka_partition", "kafka_offset")
        publish(batch_df.withColumn("origin", origin), topic, batch_id, landed_root=landed)

    _run(
        _topic_stream(spark, tables_dir)
        .writeStream.foreachBatch(send)
        .option("checkpointLocation", f"{run}/checkpoint")
    )
    return read_published(spark, landed, topic)


@job
def raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages appended as archive lines by an exactly-once text sink."""
    run = new_run_dir(spark, "raw-archive")
    out = f"{run}/archive"
    lines = (
        _topic_stream(spark, tables_dir)
        .where(archivable(F.col("value")))
        .select(archive_line(F.col("value")).alias("value"))
    )
    _run(
        lines.writeStream.format("text")
        .option("path", out)
        .option("checkpointLocation", f"{run}/checkpoint")
    )
    return spark.read.option("lineSep", "\n").text(out)


@job
def collect_tracked_posts(spark: SparkSession, tables_dir: str, topic: str = "posts") -> DataFrame:
    """Collector: keep tracked posts, publish and archive them unchanged."""
    run = new_run_dir(spark, "collector")
    checkpoint = f"{run}/checkpoint"
    writer = CollectorWriter(
        phrases=tables.track_phrases(spark, tables_dir),
        kept_path=f"{run}/kept",
        archive_path=f"{run}/archive",
        stream_id=stream_id_for(checkpoint),
        topic=topic,
        landed_root=f"{run}/topics",
    )
    _run(_topic_stream(spark, tables_dir).writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint))
    kept = spark.read.schema(
        "kafka_partition INT, kafka_offset BIGINT, value BINARY, stream_id STRING, batch_id BIGINT"
    ).parquet(make_folder(spark, f"{run}/kept"))
    return kept.select("kafka_partition", "kafka_offset", "value")


@job
def collect_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four reports on tracked posts, from incoming messages through both live jobs.

    The collector keeps the tracked posts and fills a topic, which the counting job reads with no
    earlier history.  Each is started by the command line that starts it in production and ends when
    everything has been processed.
    """
    root, name = new_run_dir(spark, "collect-and-report"), f"tracked_{uuid.uuid4().hex}"
    messages, phrases = (tables.table_path(tables_dir, table) for table in ("post_messages", "track_phrases"))
    collector = ["--landed", messages, "--phrases", phrases, "--root", f"{root}/collector", "--to", "tracked"]
    analytics = ["--landed", f"{root}/collector/topics", "--topic", "tracked", "--root", f"{root}/analytics", "--name", name]
    live.run(spark, ["collect", *collector, "--once"])
    live.run(spark, ["analyse", *analytics, "--once-within", "1 day", "--once"])
    stacked = spark.createDataFrame([], REPORT_SCHEMA)
    for report in (*REPORT_NAMES.values(), "trend"):
        if spark.catalog.tableExists(f"{name}_report_{report}"):  # without a tracked post there is none
            stacked = stacked.unionByName(spark.table(f"{name}_report_{report}"))
    return stacked


@job
def report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish the four reports from the stored history."""
    histories = {d: tables.batch_history(spark, tables_dir, d) for d in tables.DIMENSIONS}
    reports = build_reports(histories, tables.trend_rows(spark, tables_dir), rankings.CHART_K, rankings.SUMMARY_K)
    publisher = ReportPublisher(new_run_dir(spark, "reports"), prefix="history")
    publisher.publish(spark, reports)
    return stack_reports({name: publisher.read(spark, name) for name in reports})


# Reference statements in plain SQL (DuckDB dialect) of what each streaming
# job leaves behind once the whole topic is consumed; tests compare them
# with the jobs.  Batches are 10-second windows of arrival time.
_BATCH_TIME_SQL = "make_timestamp((epoch_us(arrived_at) // 10000000) * 10000000)"

LANG_HISTORY_SQL = f"""WITH {TOPIC_REFERENCE_CTES}
SELECT {_BATCH_TIME_SQL} AS batch_time, lang, COUNT(*) AS count FROM posts WHERE lang IS NOT NULL GROUP BY ALL"""

HASHTAG_HISTORY_SQL = f"""WITH {TOPIC_REFERENCE_CTES}
SELECT {_BATCH_TIME_SQL} AS batch_time, hashtags, COUNT(*) AS count
FROM tags WHERE lang = 'en' AND strlen(hashtags) = length(hashtags) GROUP BY ALL"""

SOURCE_HISTORY_SQL = f"""WITH {TOPIC_REFERENCE_CTES}
SELECT {_BATCH_TIME_SQL} AS batch_time, source_label AS source, COUNT(*) AS count
FROM fields WHERE source_label IS NOT NULL GROUP BY ALL"""

TREND_HISTORY_SQL = f"""WITH {TOPIC_REFERENCE_CTES}
SELECT {_BATCH_TIME_SQL} AS batch_time, minutes, minute_ts, hashtags FROM events"""

NEW_TOPIC_COUNTS_SQL = f"WITH {TOPIC_REFERENCE_CTES}\nSELECT dimension, key, cnt FROM dimension_counts"

LANDED_POSTS_SQL = f"""WITH {TOPIC_REFERENCE_CTES}
SELECT kafka_partition, kafka_offset, arrived_at, id, text, lang, source, created_at, hashtags FROM posts"""

MAINTAINED_MINUTE_TAG_COUNTS_SQL = f"""WITH {TOPIC_REFERENCE_CTES}
SELECT minutes, hashtags, COUNT(*) AS cnt FROM events GROUP BY minutes, hashtags"""

PUBLISHED_VALUES_SQL = "SELECT value FROM post_messages"

ARCHIVED_MESSAGES_SQL = f"""WITH {TOPIC_REFERENCE_CTES}
SELECT rtrim(txt, chr(13) || chr(10)) AS value FROM checked
WHERE reason IS NULL OR reason NOT IN ('invalid_utf8', 'blank')"""

COLLECTED_MESSAGES_SQL = f"WITH {PHRASE_MATCH_CTES}\nSELECT kafka_partition, kafka_offset, value FROM kept"
