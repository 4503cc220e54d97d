"""Row-level transforms of raw messages and decoded posts.

Every function maps a DataFrame to a DataFrame and is used unchanged by
batch jobs and inside streaming micro-batches.  A decoded post frame carries
its message key columns (``kafka_partition``, ``kafka_offset`` for topic
records) followed by ``id, text, lang, source, created_at, hashtags``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpstream.functions import fields
from chirpstream.functions.decode import POST_COLUMNS, decode_frame

TOPIC_KEYS = ["kafka_partition", "kafka_offset"]

# Nested post paths and the decoded column that holds them.
_PATH_ALIASES = {
    "entities.hashtags.text": "hashtags",
    "entities.hashtags": "hashtags",
}


def decode_messages(messages: DataFrame, value: str = "value", carry: list[str] | None = None) -> DataFrame:
    """Posts and rejects side by side: ``reason`` is null for posts."""
    return decode_frame(messages, value=value, carry=carry)


def posts_of(decoded: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The decoded posts: rows without a reject reason."""
    keys = keys if keys is not None else TOPIC_KEYS
    return decoded.where(F.col("reason").isNull()).select(*keys, *POST_COLUMNS)


def rejects_of(decoded: DataFrame, keys: list[str] | None = None, value: str = "value") -> DataFrame:
    """Messages that are not posts, with the first failing test as reason."""
    keys = keys if keys is not None else TOPIC_KEYS
    return decoded.where(F.col("reason").isNotNull()).select(*keys, "reason", value)


def without_post_bytes(decoded: DataFrame, value: str = "value") -> DataFrame:
    """``decoded`` with the raw message kept for rejects only.

    A message is several times the size of the fields read from it, so a decoded frame that is
    persisted and read again should not hold those of posts.
    """
    return decoded.withColumn(value, F.when(F.col("reason").isNotNull(), F.col(value)))


def decode_posts(messages: DataFrame, keys: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """Typed posts of a topic frame, keyed by partition and offset.

    ``extra`` columns of the message (such as ``arrived_at``) are carried
    after the keys.
    """
    keys = keys if keys is not None else TOPIC_KEYS
    carry = [*keys, *(extra or [])]
    decoded = decode_frame(messages.select(*carry, "value"), value="value", carry=carry)
    return posts_of(decoded, carry)


def decode_rejects(messages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Messages of a topic frame that are not posts, with the reason and the raw value."""
    keys = keys if keys is not None else TOPIC_KEYS
    decoded = decode_frame(messages.select(*keys, "value"), value="value", carry=keys)
    return rejects_of(decoded, keys)


def project_fields(
    posts: DataFrame,
    required: str = "lang",
    others: tuple[str, ...] = ("id", "source"),
    keys: list[str] | None = None,
) -> DataFrame:
    """Pick a required field and companions; drop rows where it is null.

    Fields may be nested paths; ``entities.hashtags.text`` names the decoded
    tag list.  Empty strings are values, not nulls.
    """
    keys = keys if keys is not None else TOPIC_KEYS

    def pick(path: str) -> Column:
        name = _PATH_ALIASES.get(path, path)
        return F.col(name).alias(path.split(".")[-1] if name == path else name)

    req = pick(required)
    return posts.where(F.col(_PATH_ALIASES.get(required, required)).isNotNull()).select(
        *keys, req, *[pick(o) for o in others]
    )


def language_filter(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts whose language code equals ``lang`` exactly (no trim, no case fold)."""
    return posts.where(F.col("lang") == F.lit(lang))


def explode_hashtags(posts: DataFrame, keys: list[str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """One row per tag occurrence with its zero-based position ``pos``."""
    keys = keys if keys is not None else TOPIC_KEYS
    carry = carry if carry is not None else ["id"]
    return posts.select(
        *keys, *carry, F.posexplode("hashtags").alias("pos", "hashtags")
    ).select(*keys, "pos", *carry, "hashtags")


def ascii_filter(tags: DataFrame, letters_only: bool = False) -> DataFrame:
    """Keep tags made only of ASCII (or, optionally, only ASCII letters)."""
    test = fields.is_ascii_letters if letters_only else fields.is_ascii
    return tags.where(test(F.col("hashtags")))


def source_labels(posts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(*keys, id, source_label)``: the client name of each post."""
    keys = keys if keys is not None else TOPIC_KEYS
    return posts.select(*keys, "id", fields.source_label(F.col("source")).alias("source_label"))


def minute_buckets(posts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(*keys, id, minutes, minute_ts)``: each post's minute label and UTC minute."""
    keys = keys if keys is not None else TOPIC_KEYS
    return posts.select(
        *keys,
        "id",
        fields.minute_label(F.col("created_at")).alias("minutes"),
        fields.minute_time(F.col("created_at")).alias("minute_ts"),
    )


def trend_events(posts: DataFrame, lang: str = "en", keys: list[str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """Every tag of a ``lang`` post paired with the post's minute.

    No ASCII filter.  Posts without a minute label are left out; posts whose
    time does not parse keep a null ``minute_ts``.
    """
    keys = keys if keys is not None else TOPIC_KEYS
    carry = carry or []
    return (
        language_filter(posts, lang)
        .where(F.col("created_at").isNotNull())
        .select(
            *keys,
            *carry,
            fields.minute_label(F.col("created_at")).alias("minutes"),
            fields.minute_time(F.col("created_at")).alias("minute_ts"),
            F.posexplode("hashtags").alias("pos", "hashtags"),
        )
        .select(*keys, "pos", *carry, "minutes", "minute_ts", "hashtags")
    )
