"""Finding hashtags worth tracking: those used together and those on the rise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpstream.operators.posts import language_filter


def related_hashtags(posts: DataFrame, lang: str = "en") -> DataFrame:
    """``(tag_a, tag_b, posts, similarity)`` for every two tags used in one post.

    ``posts`` counts the posts that hold both, ``similarity`` is their share
    of the posts that hold either.  Each post also pairs every tag with
    itself, which counts the posts of single tags in the same pass.  Pairs
    are added up before the shuffle, so a popular pair costs one row per task.
    """
    cells = (
        language_filter(posts, lang)
        .select(F.array_sort(F.array_distinct("hashtags")).alias("tags"))
        .select("tags", F.posexplode("tags").alias("pos", "tag_a"))
        .select("tag_a", F.explode(F.expr("slice(tags, pos + 1, size(tags))")).alias("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("posts"))
        .checkpoint(eager=True)
    )
    single = cells.where("tag_a = tag_b")
    return (
        cells.where("tag_a != tag_b")
        .join(single.select("tag_a", F.col("posts").alias("posts_a")), "tag_a")
        .join(single.select("tag_b", F.col("posts").alias("posts_b")), "tag_b")
        .selectExpr("tag_a", "tag_b", "posts", "posts / (posts_a + posts_b - posts) AS similarity")
    )


# The quotient of two whole numbers below 10^12 to 25 places: equal only for
# equal ratios, so ties are exact.
_GROWTH_SQL = "CAST(7 * (cnt + 1) AS DECIMAL(24, 12)) / CAST(prior_cnt + 7 AS DECIMAL(12, 0))"


def rising_hashtags(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tags of each UTC day that grew most against the seven days before.

    ``growth`` compares the day's count with the daily average of the week
    before, both smoothed by one event a day, so it is 1 for a steady tag.
    The week is summed over one row per tag and day.
    """
    week_before = Window.partitionBy("hashtags").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    ranking = Window.partitionBy("day").orderBy(F.desc("exact_growth"), F.desc("cnt"), "hashtags")
    return (
        events.where("minute_ts IS NOT NULL")
        .groupBy(F.to_date("minute_ts").alias("day"), "hashtags")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("prior_cnt", F.coalesce(F.sum("cnt").over(week_before), F.lit(0)))
        .withColumn("exact_growth", F.expr(_GROWTH_SQL))
        .withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .selectExpr("day", "hashtags", "rank", "cnt", "prior_cnt", "7 * (cnt + 1) / (prior_cnt + 7) AS growth")
    )
