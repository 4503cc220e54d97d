"""Time-window jobs over the topic: batch counts, snapshots and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstream.functions import fields
from chirpstream.operators import posts as post_ops
from chirpstream.operators import windows
from chirpstream.plans import job
from chirpstream.plans.topic import TOPIC_REFERENCE_CTES, topic_posts
from chirpstream.sources import tables

# A post is late when it reaches the topic more than this many seconds
# after its creation.
LATE_AFTER_SECONDS = 60


@job
def interval_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per 10-second window of creation time (backfill batches)."""
    return windows.interval_counts(topic_posts(spark, tables_dir))


@job
def arrival_interval_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per 10-second arrival batch, as the live stream cuts them."""
    return windows.arrival_interval_counts(topic_posts(spark, tables_dir, extra=["arrived_at"]))


@job
def batch_ranking_snapshots(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The language leaderboard after each arrival batch."""
    messages = tables.post_messages(spark, tables_dir)
    langs = post_ops.decode_posts(messages, extra=["arrived_at"]).select("arrived_at", "lang")
    return windows.leaderboard_snapshots(messages.select("arrived_at"), langs, k=k)


@job
def late_arrivals(spark: SparkSession, tables_dir: str, threshold: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Posts, late posts and the greatest delay per UTC hour of creation."""
    p = topic_posts(spark, tables_dir, extra=["arrived_at"])
    created = fields.created_time(F.col("created_at"))
    timed = p.select(
        F.date_trunc("hour", created).alias("created_hour"),
        (F.unix_micros("arrived_at") - F.unix_micros(created)).alias("delay_us"),
    ).where(F.col("created_hour").isNotNull())
    micros = F.lit(1_000_000)
    delay = ((F.col("delay_us") - F.pmod(F.col("delay_us"), micros)) / micros).cast("bigint")
    with_delay = timed.select("created_hour", delay.alias("delay"))
    return with_delay.groupBy("created_hour").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("delay") > threshold, 1)).alias("late_posts"),
        F.max("delay").alias("max_delay_s"),
    )


# Reference statements in plain SQL (DuckDB dialect); tests compare them
# with the jobs.  A window starts at whole multiples of 10 seconds since the
# epoch.
def _window_sql(ts: str) -> str:
    return f"make_timestamp((epoch_us({ts}) // 10000000) * 10000000)"


def _window_counts_sql(ts: str) -> str:
    return f"""WITH {TOPIC_REFERENCE_CTES},
w AS (SELECT *, {_window_sql(ts)} AS window_start FROM fields WHERE {ts} IS NOT NULL)
SELECT 'lang' AS dimension, window_start, lang AS key, COUNT(*) AS count FROM w WHERE lang IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'hashtags', window_start, t, COUNT(*)
FROM (SELECT window_start, unnest(hashtags) AS t FROM w WHERE lang = 'en')
WHERE strlen(t) = length(t) GROUP BY ALL
UNION ALL
SELECT 'source', window_start, source_label, COUNT(*) FROM w WHERE source_label IS NOT NULL GROUP BY ALL"""


CREATION_WINDOW_COUNTS_SQL = _window_counts_sql("created_time")
ARRIVAL_WINDOW_COUNTS_SQL = _window_counts_sql("arrived_at")

HOURLY_LATENESS_SQL = f"""WITH {TOPIC_REFERENCE_CTES},
d AS (
  SELECT date_trunc('hour', created_time) AS created_hour,
         (epoch_us(arrived_at) - epoch_us(created_time)) // 1000000 AS delay
  FROM fields WHERE created_time IS NOT NULL
)
SELECT created_hour, COUNT(*) AS posts, COUNT(*) FILTER (WHERE delay > 60) AS late_posts, MAX(delay) AS max_delay_s
FROM d GROUP BY created_hour"""

LANG_LEADERBOARD_AFTER_EACH_BATCH_SQL = f"""WITH {TOPIC_REFERENCE_CTES},
batches AS (SELECT DISTINCT {_window_sql("arrived_at AT TIME ZONE 'UTC'")} AS batch_time FROM post_messages),
arrivals AS (
  SELECT lang, {_window_sql("arrived_at")} AS w, COUNT(*) AS n FROM posts WHERE lang IS NOT NULL GROUP BY ALL
),
standings AS (
  SELECT b.batch_time, a.lang, SUM(a.n) AS cnt FROM batches b JOIN arrivals a ON a.w <= b.batch_time GROUP BY ALL
)
SELECT batch_time, CAST(rnk AS INTEGER) AS rank, lang, CAST(cnt AS BIGINT) AS cnt FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_time ORDER BY cnt DESC, lang) AS rnk FROM standings
) WHERE rnk <= 10"""
