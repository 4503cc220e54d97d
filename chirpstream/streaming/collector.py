"""Collector and archive jobs: filter, publish and archive raw messages.

The collector keeps the incoming messages that are posts matching a
currently tracked phrase and delivers their bytes unchanged to the posts
topic and to replayable line-per-message archive files.  Each batch
replaces its own partitions in every output, so a checkpointed restart
neither loses nor repeats a message.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpstream.functions.decode import JSON_WHITESPACE, decode_frame
from chirpstream.sources.tables import spread_small_scan
from chirpstream.operators import keyword
from chirpstream.operators import posts as post_ops
from chirpstream.sources.topic import publish
from chirpstream.streaming.history import write_batch_partition


def archivable(value: Column) -> Column:
    """Valid UTF-8 that is not empty or only white space."""
    text = value.cast("string")
    return F.is_valid_utf8(text) & (F.btrim(text, F.lit(JSON_WHITESPACE)) != "")


def archive_line(value: Column) -> Column:
    """A message as one archive line: trailing line terminators removed."""
    return F.regexp_replace(value.cast("string"), r"[\r\n]+\z", "")


@dataclass
class CollectorWriter:
    """``foreachBatch`` function of the collector job.

    ``phrases`` is the tracked-phrase table (phrase_id, phrase, removed_at);
    rows with a ``removed_at`` are no longer tracked.
    """

    phrases: DataFrame
    kept_path: str
    archive_path: str
    stream_id: str
    topic: str = "posts"
    servers: str | None = None
    landed_root: str | None = None
    keys: list[str] = field(default_factory=lambda: list(post_ops.TOPIC_KEYS))

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        messages = spread_small_scan(batch_df.select(*self.keys, "value"))
        decoded = decode_frame(messages, value="value", carry=self.keys)
        posts = decoded.where(F.col("reason").isNull())
        kept = keyword.keyword_filter(posts, self.phrases, self.keys, carry=["value"]).persist()
        try:
            write_batch_partition(kept, self.kept_path, self.stream_id, batch_id)
            sent = kept.withColumn("origin", F.concat_ws(":", F.lit(self.stream_id), *self.keys))
            publish(sent, self.topic, batch_id, servers=self.servers, landed_root=self.landed_root)
            lines = kept.select(archive_line(F.col("value")).alias("value"))
            (
                lines.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .text(self.archive_path)
            )
        finally:
            kept.unpersist()
