"""How accounts and client applications share the posts of a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstream.functions import fields


def client_lang_mix(posts: DataFrame) -> DataFrame:
    """Posts and distinct accounts per client label and language.

    Many posts from few accounts in one language point to automation.  A
    null label or language is a group of its own; posts with neither, such
    as service notices, are left out.
    """
    labelled = posts.select(fields.source_label(F.col("source")).alias("source"), "lang", "user_id")
    return (
        labelled.where("source IS NOT NULL OR lang IS NOT NULL")
        .groupBy("source", "lang")
        .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("accounts"))
    )


def account_shares(posts: DataFrame, lang: str = "en") -> DataFrame:
    """What each account contributes to posts, counted hashtags and active minutes.

    Counted hashtags are the ASCII tags of posts in ``lang``.  Shares are of
    all accounts together and null where nothing was counted; minutes can be
    shared between accounts.  Posts are reduced to one row per account and
    minute first, so a busy account is added up where it is read.
    """
    counted = F.when(F.col("lang") == lang, F.size(F.filter("hashtags", fields.is_ascii))).otherwise(0)
    cells = (
        posts.where("user_id IS NOT NULL")
        .select("user_id", fields.minute_time(F.col("created_at")).alias("minute"), F.coalesce(counted, F.lit(0)).alias("tags"))
        .groupBy("user_id", "minute")
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("tags").alias("tags"))
        .checkpoint(eager=True)
    )
    total = cells.agg(F.sum("posts").alias("posts"), F.sum("tags").alias("tags"), F.count_distinct("minute").alias("minutes")).first()
    figures = cells.groupBy("user_id").agg(
        F.sum("posts").alias("posts"), F.sum("tags").alias("tags"), F.count("minute").alias("minutes")
    )
    columns = ["user_id"]
    for name in ("posts", "tags", "minutes"):
        share = F.col(name) / F.lit(total[name]) if total[name] else F.lit(None)
        columns += [name, share.cast("double").alias(f"{name.removesuffix('s')}_share")]
    return figures.select(*columns)
