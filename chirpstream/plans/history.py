"""Jobs over the stored history of earlier stream runs.

The batch-count tables (``lang_batches``, ``tag_batches``,
``client_batches``) hold one row per run, batch and key; ``trend_rows``
holds one row per hashtag occurrence.  Totals are plain sums over the rows
as stored, so a batch appended twice by a restart counts twice, as it does
for every reader of the history.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstream.operators import compaction, counts, rankings, trends
from chirpstream.operators.history import batch_audit
from chirpstream.plans import job
from chirpstream.plans.topic import TOPIC_REFERENCE_CTES, topic_posts
from chirpstream.session import new_run_dir
from chirpstream.sources import catalog, tables
from chirpstream.sources.span_totals import SpanTotals
from chirpstream.sources.tables import DIMENSIONS, HISTORY_TABLES

# SQL over the language history by table name: totals per UTC day.
DAILY_LANG_TOTALS_SQL = """
SELECT CAST(batch_time AS DATE) AS day, lang, CAST(SUM(count) AS BIGINT) AS cnt
FROM {table}
GROUP BY CAST(batch_time AS DATE), lang
"""

# Default period of period_rankings: one week of February 2026, UTC.
DEFAULT_PERIOD = (
    datetime(2026, 2, 9, tzinfo=timezone.utc),
    datetime(2026, 2, 16, tzinfo=timezone.utc),
)

# Periods of rolling_rankings.
ROLLING_PERIODS = {"day": timedelta(days=1), "week": timedelta(weeks=1), "four_weeks": timedelta(weeks=4)}


# Reference statements of the history jobs in plain SQL over the stored
# tables (DuckDB dialect, timestamps as UTC wall-clock time).  Tests run them
# and compare with the Spark jobs.


def _ranking_sql(table: str, key: str, k: int) -> str:
    return f"""
SELECT {key}, CAST(rnk AS INTEGER) AS rank, cnt
FROM (
  SELECT {key}, cnt, ROW_NUMBER() OVER (ORDER BY cnt DESC, {key}) AS rnk
  FROM (SELECT {key}, CAST(SUM(count) AS BIGINT) AS cnt FROM {table} GROUP BY {key})
)
WHERE rnk <= {k}
"""


ALL_TIME_LANG_RANKING_SQL = _ranking_sql("lang_batches", "lang", 10)
ALL_TIME_HASHTAG_RANKING_SQL = _ranking_sql("tag_batches", "hashtags", 20)
ALL_TIME_CLIENT_RANKING_SQL = _ranking_sql("client_batches", "source", 10)

_STACKED_HISTORY_SQL = """
SELECT 'lang' AS dimension, stream_id, batch_id, batch_time, lang AS key, count FROM lang_batches
UNION ALL
SELECT 'hashtags', stream_id, batch_id, batch_time, hashtags, count FROM tag_batches
UNION ALL
SELECT 'source', stream_id, batch_id, batch_time, source, count FROM client_batches
"""

ALL_TIME_TOTALS_SQL = f"""
SELECT dimension, key, CAST(SUM(count) AS BIGINT) AS cnt
FROM ({_STACKED_HISTORY_SQL})
GROUP BY dimension, key
"""

DEFAULT_PERIOD_RANKINGS_SQL = f"""
WITH totals AS (
  SELECT dimension, key, CAST(SUM(count) AS BIGINT) AS cnt
  FROM ({_STACKED_HISTORY_SQL})
  WHERE batch_time >= TIMESTAMPTZ '2026-02-09 00:00:00+00'
    AND batch_time < TIMESTAMPTZ '2026-02-16 00:00:00+00'
  GROUP BY dimension, key
),
ranked AS (
  SELECT dimension, key, cnt,
         ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY cnt DESC, key) AS rnk
  FROM totals
)
SELECT dimension, key, CAST(rnk AS INTEGER) AS rank, cnt
FROM ranked
WHERE rnk <= CASE dimension WHEN 'hashtags' THEN 20 ELSE 10 END
"""

ROLLING_RANKINGS_SQL = f"""
WITH s AS ({_STACKED_HISTORY_SQL}),
totals AS (
  SELECT period, dimension, key, CAST(SUM(count) AS BIGINT) AS cnt
  FROM s
  CROSS JOIN (SELECT date_trunc('hour', MAX(batch_time)) + INTERVAL 1 HOUR AS until FROM s)
  CROSS JOIN (VALUES ('day', 24), ('week', 168), ('four_weeks', 672)) p(period, hours)
  WHERE batch_time >= until - to_hours(hours)
  GROUP BY period, dimension, key
)
SELECT period, dimension, key, CAST(rnk AS INTEGER) AS rank, cnt
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY period, dimension ORDER BY cnt DESC, key) AS rnk FROM totals
)
WHERE rnk <= CASE dimension WHEN 'hashtags' THEN 20 ELSE 10 END
"""

DAILY_LANG_TOTALS_REFERENCE_SQL = """
SELECT CAST((batch_time AT TIME ZONE 'UTC') AS DATE) AS day, lang, CAST(SUM(count) AS BIGINT) AS cnt
FROM lang_batches
GROUP BY 1, 2
"""

STORED_AI_SERIES_SQL = """
SELECT minutes, COUNT(*) AS cnt FROM trend_rows WHERE hashtags = 'AI' GROUP BY minutes
"""

STORED_MINUTE_HASHTAG_COUNTS_SQL = """
SELECT minutes, hashtags, COUNT(*) AS cnt FROM trend_rows GROUP BY minutes, hashtags
"""

_STORED_TOP5_SQL = """
SELECT hashtags, CAST(ROW_NUMBER() OVER (ORDER BY cnt DESC, hashtags) AS INTEGER) AS rank
FROM (SELECT hashtags, SUM(count) AS cnt FROM tag_batches GROUP BY hashtags)
QUALIFY rank <= 5
"""

STORED_TOP5_HASHTAG_TREND_SQL = f"""
SELECT t.hashtags, t.minutes, COUNT(*) AS cnt
FROM trend_rows t JOIN ({_STORED_TOP5_SQL}) top USING (hashtags)
GROUP BY t.hashtags, t.minutes
"""

BATCH_AUDIT_SQL = f"""
WITH s AS ({_STACKED_HISTORY_SQL}),
repeated AS (
  SELECT dimension, stream_id, COUNT(DISTINCT batch_id) AS repeated_batches
  FROM (SELECT dimension, stream_id, batch_id, key FROM s
        GROUP BY ALL HAVING COUNT(*) > 1)
  GROUP BY ALL
)
SELECT s.dimension, s.stream_id, COUNT(DISTINCT s.batch_id) AS batches, COUNT(*) AS rows,
       MIN(s.batch_time) AT TIME ZONE 'UTC' AS first_batch_time,
       MAX(s.batch_time) AT TIME ZONE 'UTC' AS last_batch_time,
       COALESCE(MAX(r.repeated_batches), 0) AS repeated_batches
FROM s LEFT JOIN repeated r ON s.dimension = r.dimension AND s.stream_id = r.stream_id
GROUP BY s.dimension, s.stream_id
"""

DEDUPLICATED_HISTORY_SQL = f"""
SELECT DISTINCT dimension, stream_id, batch_id, batch_time AT TIME ZONE 'UTC' AS batch_time, key, count
FROM ({_STACKED_HISTORY_SQL})
"""

REPORTS_SQL = f"""
SELECT 'langs' AS report, lang AS key, CAST(NULL AS VARCHAR) AS minutes, rank, cnt
FROM ({ALL_TIME_LANG_RANKING_SQL})
UNION ALL
SELECT 'hashtags', hashtags, NULL, rank, cnt FROM ({ALL_TIME_HASHTAG_RANKING_SQL})
UNION ALL
SELECT 'sources', source, NULL, rank, cnt FROM ({ALL_TIME_CLIENT_RANKING_SQL})
UNION ALL
SELECT 'trend', t.hashtags, t.minutes, MAX(top.rank), COUNT(*)
FROM trend_rows t JOIN ({_STORED_TOP5_SQL}) top USING (hashtags)
GROUP BY t.hashtags, t.minutes
"""


def _histories(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {d: tables.batch_history(spark, tables_dir, d) for d in DIMENSIONS}


@job
def history_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time totals of the three batch-count tables as (dimension, key, cnt)."""
    return rankings.stacked_history_totals(_histories(spark, tables_dir))


def _top_from_history(spark: SparkSession, tables_dir: str, dimension: str, k: int) -> DataFrame:
    key = HISTORY_TABLES[dimension][1]
    totals = rankings.history_totals(tables.batch_history(spark, tables_dir, dimension))
    return rankings.top_k(totals, "key", "cnt", k).withColumnRenamed("key", key)


@job
def top_langs(spark: SparkSession, tables_dir: str, k: int = rankings.CHART_K["lang"]) -> DataFrame:
    """Languages ranked by all-time count in the stored batch history (k=10, 5 for the summary)."""
    return _top_from_history(spark, tables_dir, "lang", k)


@job
def top_hashtags(spark: SparkSession, tables_dir: str, k: int = rankings.CHART_K["hashtags"]) -> DataFrame:
    """Hashtags ranked by all-time count in the stored batch history (k=20, 5 for the summary)."""
    return _top_from_history(spark, tables_dir, "hashtags", k)


@job
def top_sources(spark: SparkSession, tables_dir: str, k: int = rankings.CHART_K["source"]) -> DataFrame:
    """Client applications ranked by all-time count in the stored history (k=10, 5 for the summary)."""
    return _top_from_history(spark, tables_dir, "source", k)


@job
def period_rankings(
    spark: SparkSession,
    tables_dir: str,
    start: datetime = DEFAULT_PERIOD[0],
    end: datetime = DEFAULT_PERIOD[1],
    ks: dict[str, int] | None = None,
) -> DataFrame:
    """Rankings over batches with ``start <= batch_time < end``.

    The time predicate reaches the Parquet scan, so row groups outside the
    period are skipped.
    """
    in_period = (F.col("batch_time") >= F.lit(start)) & (F.col("batch_time") < F.lit(end))
    hist = {d: t.where(in_period) for d, t in _histories(spark, tables_dir).items()}
    return rankings.top_k_per_dimension(rankings.stacked_history_totals(hist), ks or rankings.CHART_K)


def stacked_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored batch counts of all dimensions: ``(dimension, key, batch_time, count)``."""
    parts = [t.select(F.lit(d).alias("dimension"), "key", "batch_time", "count") for d, t in _histories(spark, tables_dir).items()]
    return reduce(DataFrame.unionByName, parts)


@job
def rolling_rankings(spark: SparkSession, tables_dir: str, totals_dir: str | None = None, ks: dict[str, int] | None = None) -> DataFrame:
    """Rankings over the last day, week and four weeks of the stored history.

    The periods end with the hour of the latest batch.  They are added up from the totals of whole
    spans of hours under ``totals_dir``, which each run brings up to date; without it they are made
    anew.  An empty history gives no rows.
    """
    history = stacked_batches(spark, tables_dir)
    # The start of the hour, as seconds; it may still be going on, so its batches are read as stored.
    latest = history.agg(F.expr("unix_seconds(date_trunc('HOUR', max(batch_time)))")).first()[0]
    hour = datetime.fromtimestamp(latest or 0, timezone.utc)
    spans = SpanTotals(spark, totals_dir or new_run_dir(spark, "span-totals"))
    spans.update(history, hour)
    end = hour + timedelta(hours=1)
    ranked = [
        rankings.top_k_per_dimension(spans.totals(history, end - length, end), ks).select(F.lit(period).alias("period"), "*")
        for period, length in ROLLING_PERIODS.items()
    ]
    return reduce(DataFrame.unionByName, ranked)


@job
def history_sql(spark: SparkSession, tables_dir: str, table: str = "lang_batches") -> DataFrame:
    """Daily language totals, queried by table name through the catalog."""
    catalog.register_table(spark, table, tables.table_path(tables_dir, "lang_batches"))
    return spark.sql(DAILY_LANG_TOTALS_SQL.format(table=catalog.quote(table)))


@job
def history_hashtag_series(spark: SparkSession, tables_dir: str, tag: str = "AI") -> DataFrame:
    """One tag's stored occurrences per minute label; labels are not merged."""
    return trends.hashtag_series(tables.trend_rows(spark, tables_dir), tag, by="minutes")


@job
def history_minute_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trend rows per minute label and tag, every stored row counted."""
    return trends.minute_hashtag_counts(tables.trend_rows(spark, tables_dir), by="minutes")


def stored_tag_trend(tag_history: DataFrame, trend_history: DataFrame, k: int = rankings.SUMMARY_K) -> DataFrame:
    """Per-minute series of the k top tags of the stored counts, with their rank."""
    top = rankings.top_k(rankings.history_totals(tag_history), "key", "cnt", k).select(
        F.col("key").alias("hashtags"), "rank"
    )
    series = trends.series_of_tags(trend_history, top, by="minutes")
    return series.join(F.broadcast(top), "hashtags").select("hashtags", "minutes", "cnt", "rank")


@job
def history_top_hashtag_trend(spark: SparkSession, tables_dir: str, k: int = rankings.SUMMARY_K) -> DataFrame:
    """Per-minute series, from stored trend rows, of the k top tags of the stored counts."""
    return stored_tag_trend(
        tables.batch_history(spark, tables_dir, "hashtags"), tables.trend_rows(spark, tables_dir), k
    ).select("hashtags", "minutes", "cnt")


@job
def history_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: batches, rows, time range and batches appended more than once."""
    return batch_audit(_histories(spark, tables_dir))


@job
def history_compaction(spark: SparkSession, tables_dir: str, catalog_prefix: str = "history") -> DataFrame:
    """Drop rows appended twice and rewrite the history compactly, day by day.

    Each table is kept under ``<catalog_prefix>_<table>``, made of the stored rows when they are first
    seen or have changed.  Only days with repeated rows or many small files are written, and each
    is replaced at once.  The source files are never modified.
    """
    base = new_run_dir(spark, "history-compaction")
    parts = []
    for dimension, (table, key) in HISTORY_TABLES.items():
        name, stored = f"{catalog_prefix}_{table}", tables.read_table(spark, tables_dir, table)
        files = "\n".join(sorted(stored.inputFiles()))
        compaction.import_history(spark, name, stored, f"{base}/{table}", hashlib.sha256(files.encode()).hexdigest())
        compaction.compact_history(spark, name, f"{base}/{table}")
        rows = spark.table(name).withColumnRenamed(key, "key")
        parts.append(rows.select(F.lit(dimension).alias("dimension"), "stream_id", "batch_id", "batch_time", "key", "count"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


@job
def all_time_rankings(spark: SparkSession, tables_dir: str, ks: dict[str, int] | None = None) -> DataFrame:
    """Rankings over stored history plus everything newly on the topic."""
    stored = rankings.stacked_history_totals(_histories(spark, tables_dir))
    fresh = counts.dimension_counts(topic_posts(spark, tables_dir))
    combined = (
        stored.unionByName(fresh)
        .groupBy("dimension", "key")
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
    )
    return rankings.top_k_per_dimension(combined, ks or rankings.CHART_K)

TOPIC_PLUS_HISTORY_RANKINGS_SQL = f"""WITH {TOPIC_REFERENCE_CTES},
combined AS (
  SELECT dimension, key, CAST(SUM(cnt) AS BIGINT) AS cnt FROM (
    SELECT dimension, key, cnt FROM dimension_counts
    UNION ALL SELECT dimension, key, count FROM ({_STACKED_HISTORY_SQL})
  ) GROUP BY dimension, key
)
SELECT dimension, key, CAST(rnk AS INTEGER) AS rank, cnt FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY cnt DESC, key) AS rnk FROM combined
) WHERE rnk <= CASE dimension WHEN 'hashtags' THEN 20 ELSE 10 END"""
