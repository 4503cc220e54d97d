"""The four report datasets behind the charts.

* ``langs``    - top languages by all-time count (10);
* ``hashtags`` - top English ASCII hashtags (20);
* ``sources``  - top client applications (10);
* ``trend``    - per-minute series of the five top hashtags.

All are computed from the stored history, so they cover every batch so far.
Rows share one shape: ``report, key, minutes, rank, cnt`` (``minutes`` is
null outside the trend report).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstream.operators import rankings, trends

REPORT_SCHEMA = "report STRING, key STRING, minutes STRING, rank INT, cnt BIGINT"
REPORT_NAMES = {"lang": "langs", "hashtags": "hashtags", "source": "sources"}


def ranking_report(history: DataFrame, name: str, k: int) -> DataFrame:
    """Top-k report of one batch-count history with a ``key`` column."""
    top = rankings.top_k(rankings.history_totals(history), "key", "cnt", k)
    return top.select(
        F.lit(name).alias("report"),
        "key",
        F.lit(None).cast("string").alias("minutes"),
        "rank",
        F.col("cnt").cast("bigint").alias("cnt"),
    )


def trend_report(tag_history: DataFrame, trend_history: DataFrame, k: int = rankings.SUMMARY_K) -> DataFrame:
    """Series of the k top tags of the stored counts, read from the trend rows."""
    top = rankings.top_k(rankings.history_totals(tag_history), "key", "cnt", k).select(
        F.col("key").alias("hashtags"), "rank"
    )
    series = trends.series_of_tags(trend_history, top, by="minutes")
    return series.join(F.broadcast(top), "hashtags").select(
        F.lit("trend").alias("report"),
        F.col("hashtags").alias("key"),
        "minutes",
        "rank",
        F.col("cnt").cast("bigint").alias("cnt"),
    )


def build_reports(
    histories: dict[str, DataFrame],
    trend_history: DataFrame,
    ks: dict[str, int] | None = None,
    trend_k: int = rankings.SUMMARY_K,
) -> dict[str, DataFrame]:
    """All four reports keyed by report name."""
    ks = ks or rankings.CHART_K
    reports = {
        REPORT_NAMES[d]: ranking_report(histories[d], REPORT_NAMES[d], ks[d])
        for d in ("lang", "hashtags", "source")
    }
    reports["trend"] = trend_report(histories["hashtags"], trend_history, trend_k)
    return reports


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """The reports stacked into one frame of the common report shape."""
    return reduce(DataFrame.unionByName, reports.values())


def reports_from_state(
    totals: DataFrame,
    cube: DataFrame,
    ks: dict[str, int] | None = None,
    trend_k: int = rankings.SUMMARY_K,
) -> dict[str, DataFrame]:
    """The four reports from running state instead of the whole history.

    ``totals`` is ``(dimension, key, cnt)`` over all history; ``cube`` is
    ``(minutes, hashtags, cnt)`` with one row per minute label and tag.  The
    top tags (at most ``trend_k``) are taken to the driver and become an
    ``IN`` filter, which the Parquet scan of the cube uses to skip row groups
    (the cube is sorted by tag inside each day).
    """
    ks = ks or rankings.CHART_K
    reports = {}
    for dimension in ("lang", "hashtags", "source"):
        name = REPORT_NAMES[dimension]
        top = rankings.top_k(totals.where(F.col("dimension") == F.lit(dimension)).select("key", "cnt"), "key", "cnt", ks[dimension])
        reports[name] = top.select(
            F.lit(name).alias("report"),
            "key",
            F.lit(None).cast("string").alias("minutes"),
            "rank",
            F.col("cnt").cast("bigint").alias("cnt"),
        )
    leaders = rankings.top_k(
        totals.where(F.col("dimension") == F.lit("hashtags")).select("key", "cnt"), "key", "cnt", trend_k
    ).collect()
    rank_of = {r["key"]: r["rank"] for r in leaders}
    rank_col = F.lit(None).cast("int")
    for tag, rank in rank_of.items():
        rank_col = F.when(F.col("hashtags") == F.lit(tag), F.lit(rank)).otherwise(rank_col)
    series = cube.where(F.col("hashtags").isin(list(rank_of))) if rank_of else cube.limit(0)
    reports["trend"] = series.select(
        F.lit("trend").alias("report"),
        F.col("hashtags").alias("key"),
        "minutes",
        rank_col.alias("rank"),
        F.col("cnt").cast("bigint").alias("cnt"),
    )
    return reports
