"""Matching posts against tracked phrases.

Rule: lower-case the post text and each phrase, split both into tokens on
runs of characters that are not Unicode letters, numbers or underscore, and
drop empty tokens.  A phrase matches a post when all of its tokens occur
among the post's tokens, in any order; a phrase without tokens matches
nothing.  A post passes when any tracked phrase matches.

Each phrase is looked up by its longest token.  Posts join the phrases on
that token and test the other tokens of those phrases only, so a post never
meets a phrase it shares nothing with, and a matching pair comes out once.
Spark broadcasts the phrases where their size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstream.functions import fields


def tracked_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases still tracked: those with no ``removed_at``."""
    return phrases.where(F.col("removed_at").isNull())


def phrases_by_token(phrases: DataFrame) -> DataFrame:
    """``(phrase_id, phrase_tokens, token)``: ``token`` is the longest of the phrase."""
    by_length = F.transform("phrase_tokens", lambda t: F.struct(F.length(t), t.alias("token")))
    return (
        phrases.select("phrase_id", F.array_distinct(fields.tokens(F.col("phrase"))).alias("phrase_tokens"))
        .where(F.size("phrase_tokens") > 0)
        .withColumn("token", F.array_max(by_length)["token"])
    )


def phrase_matches(posts: DataFrame, phrases: DataFrame, keys: list[str], carry: list[str] | None = None) -> DataFrame:
    """``(*keys, *carry, phrase_id)`` for every post and phrase that matches."""
    columns = [*keys, *(carry or [])]
    return (
        posts.where(F.col("text").isNotNull())
        .select(*columns, F.array_distinct(fields.tokens(F.col("text"))).alias("post_tokens"))
        .select("*", F.explode("post_tokens").alias("token"))
        .join(phrases_by_token(phrases), "token")
        .where(F.size(F.array_except("phrase_tokens", "post_tokens")) == 0)
        .select(*columns, "phrase_id")
    )


def keyword_filter(posts: DataFrame, phrases: DataFrame, keys: list[str], carry: list[str] | None = None) -> DataFrame:
    """Posts whose text matches any tracked phrase, one row per post message."""
    return phrase_matches(posts, tracked_phrases(phrases), keys, carry).drop("phrase_id").dropDuplicates(keys)


def phrase_match_counts(posts: DataFrame, phrases: DataFrame, keys: list[str]) -> DataFrame:
    """Posts matched by each phrase (removed or not); 0 when none match."""
    per_phrase = (
        phrase_matches(posts, phrases, keys)
        .groupBy("phrase_id")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    return (
        phrases.select("phrase_id", "phrase")
        .join(per_phrase, "phrase_id", "left")
        .select("phrase_id", "phrase", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))
    )
