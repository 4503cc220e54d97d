"""Counting languages, hashtags and client applications.

Counts are ``groupBy(...).count()``: Spark aggregates partially inside each
task before the shuffle, so a hot key (one language or tag carrying a large
share of all posts) is shuffled as one partial count per task, never as its
raw rows.

``dimension_keys`` produces all three kinds of key from one pass over the
posts, so a job that needs the three counts scans and decodes once and
shuffles once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstream.functions import fields
from chirpstream.operators.posts import ascii_filter, explode_hashtags, language_filter

_KEY_TYPE = "array<struct<dimension:string,key:string>>"


def lang_counts(posts: DataFrame) -> DataFrame:
    """Post messages per non-null ``lang``; every non-null value is a key."""
    return posts.where(F.col("lang").isNotNull()).groupBy("lang").agg(F.count(F.lit(1)).alias("count"))


def english_tags(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Every hashtag occurrence of ``lang`` posts, one row each."""
    return explode_hashtags(language_filter(posts, lang), keys=[], carry=[])


def hashtag_counts(posts: DataFrame, lang: str = "en", letters_only: bool = False) -> DataFrame:
    """Occurrences of ASCII tags in ``lang`` posts; keys are case-sensitive."""
    tags = ascii_filter(english_tags(posts, lang), letters_only=letters_only)
    return tags.groupBy("hashtags").agg(F.count(F.lit(1)).alias("count"))


def non_ascii_hashtags(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Tags the ASCII rule keeps out of the rankings, with their occurrences."""
    tags = english_tags(posts, lang).where(fields.has_non_ascii(F.col("hashtags")))
    return tags.groupBy("hashtags").agg(F.count(F.lit(1)).alias("count"))


def source_counts(posts: DataFrame) -> DataFrame:
    """Post messages per client label, all languages."""
    labels = posts.select(fields.source_label(F.col("source")).alias("source"))
    return labels.where(F.col("source").isNotNull()).groupBy("source").agg(F.count(F.lit(1)).alias("count"))


def unlabeled_sources(posts: DataFrame) -> DataFrame:
    """Source values from which no client name can be extracted."""
    unlabeled = posts.where(
        F.col("source").isNotNull() & fields.source_label(F.col("source")).isNull()
    )
    return unlabeled.groupBy("source").agg(F.count(F.lit(1)).alias("count"))


def dimension_keys(
    posts: DataFrame,
    lang: str = "en",
    letters_only: bool = False,
    carry: list[str] | None = None,
) -> DataFrame:
    """Every key a post contributes, as ``(dimension, key)`` rows.

    ``lang``: the post's language; ``source``: its client label;
    ``hashtags``: each ASCII tag occurrence of a ``lang`` post.  Null keys
    are dropped.  ``carry`` columns (for example a batch time) are kept.
    """
    test = fields.is_ascii_letters if letters_only else fields.is_ascii

    def entry(dimension: str, key):
        return F.struct(F.lit(dimension).alias("dimension"), key.alias("key"))

    tags = F.when(F.col("lang") == F.lit(lang), F.filter("hashtags", test))
    items = F.concat(
        F.array(entry("lang", F.col("lang"))),
        F.array(entry("source", fields.source_label(F.col("source")))),
        F.coalesce(
            F.transform(tags, lambda t: entry("hashtags", t)),
            F.array().cast(_KEY_TYPE),
        ),
    )
    return (
        posts.select(*(carry or []), F.inline(items))
        .where(F.col("key").isNotNull())
    )


def dimension_counts(posts: DataFrame, lang: str = "en", group: list[str] | None = None) -> DataFrame:
    """Counts of all three dimensions in one pass: ``(*group, dimension, key, cnt)``."""
    group = group or []
    keys = dimension_keys(posts, lang=lang, carry=group)
    return keys.groupBy(*group, "dimension", "key").agg(F.count(F.lit(1)).alias("cnt"))
