"""Per-minute hashtag series and the trend of the top tags.

The top-k tag list holds at most k rows (k is a small parameter), so it is
always broadcast and its join never shuffles the event side.  Over stored
trend rows (``series_of_tags``) the list is a left-semi join that Catalyst
places below the aggregation, so only the top tags' rows reach the shuffle.
Over the topic (``topic_tag_trend``) the posts are aggregated once into a
(tag, minute) cube that serves both the ranking and the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpstream.functions import fields
from chirpstream.operators.rankings import SUMMARY_K, top_k


def hashtag_series(events: DataFrame, tag: str = "AI", by: str = "minutes") -> DataFrame:
    """Occurrences of one tag per minute (label or ``minute_ts``); sparse."""
    return (
        events.where((F.col("hashtags") == F.lit(tag)) & F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def minute_hashtag_counts(events: DataFrame, by: str = "minutes") -> DataFrame:
    """The trend cube: occurrences per minute and tag."""
    return (
        events.where(F.col(by).isNotNull())
        .groupBy(by, "hashtags")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def series_of_tags(events: DataFrame, tags: DataFrame, by: str = "minutes") -> DataFrame:
    """Per-minute counts of the tags listed in ``tags`` (at most k rows)."""
    chosen = events.where(F.col(by).isNotNull()).join(
        F.broadcast(tags.select("hashtags")), "hashtags", "left_semi"
    )
    return chosen.groupBy("hashtags", by).agg(F.count(F.lit(1)).alias("cnt"))


def top_tags(tag_counts: DataFrame, k: int = SUMMARY_K, cnt: str = "count") -> DataFrame:
    """The k most used tags of ``(hashtags, cnt)`` rows, ties by tag."""
    return top_k(tag_counts, "hashtags", cnt, k)


def topic_tag_trend(posts: DataFrame, k: int = SUMMARY_K, by: str = "minutes", lang: str = "en") -> DataFrame:
    """Series of the k most used ASCII tags of ``lang`` posts, per minute.

    Tags are ranked over every ``lang`` post (also those without a usable
    time); the series counts every occurrence of a ranked tag whose minute
    is known.  The posts are aggregated once into a (tag, minute) cube that
    the ranking and the series both read, so the scan, the decode and the
    first shuffle run once: the second branch reuses the cube's shuffle.
    Reuse needs both branches to hold the same partial aggregation, so:

    * the ASCII and known-minute tests are one aggregate column, ``_cell``
      (2 for an ASCII tag, plus 1 for a known minute), filtered above the
      cube; a filter on a grouping column would be pushed below it, and two
      separate columns would be pruned differently in each branch;
    * the cube states the null test that the join would otherwise infer;
    * the top tags (unique) meet the cube in an inner join, since a
      semi-join would be pushed below the aggregation.
    """
    minute = (
        fields.minute_label(F.col("created_at"))
        if by == "minutes"
        else fields.minute_time(F.col("created_at"))
    )
    cell = F.when(fields.is_ascii(F.col("hashtags")), 2).otherwise(0) + F.when(
        F.col(by).isNotNull(), 1
    ).otherwise(0)
    cube = (
        posts.where(F.col("lang") == F.lit(lang))
        .select(minute.alias(by), F.explode("hashtags").alias("hashtags"))
        .where(F.col("hashtags").isNotNull())
        .groupBy("hashtags", by)
        .agg(F.count(F.lit(1)).alias("cnt"), F.max(cell).alias("_cell"))
    )
    totals = (
        cube.where(F.col("_cell") >= 2)
        .groupBy("hashtags")
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
    )
    chosen = F.broadcast(top_tags(totals, k, cnt="cnt").select("hashtags"))
    timed = cube.where(F.pmod(F.col("_cell"), F.lit(2)) == 1)
    return timed.join(chosen, "hashtags", "inner").select("hashtags", by, "cnt")


def minute_top_hashtags(events: DataFrame, k: int = SUMMARY_K, by: str = "minute_ts") -> DataFrame:
    """The k most used tags of each minute, ranked by count then tag.

    ``row_number() <= k`` lets Spark insert a per-task group limit before
    the shuffle, so a busy minute sends at most k rows per task.
    """
    cube = minute_hashtag_counts(events, by=by)
    order = Window.partitionBy(by).orderBy(F.col("cnt").desc(), F.col("hashtags").asc())
    ranked = cube.select(by, "hashtags", "cnt", F.row_number().over(order).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= k).select(by, "rank", "hashtags", "cnt")
