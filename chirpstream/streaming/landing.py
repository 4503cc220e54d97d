"""Landing the topic into a typed post table with a quarantine.

Each micro-batch is decoded once; posts go to the post table, partitioned
by arrival date and then by run and batch, and rejects (with their reason)
to the reject table.  Both writes replace only the batch's own partitions,
so rerunning a batch or restarting from the checkpoint adds no row twice
and loses none.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstream.functions.decode import decode_frame
from chirpstream.sources.tables import spread_small_scan
from chirpstream.operators import posts as post_ops
from chirpstream.streaming.history import write_batch_partition

POST_TABLE_SCHEMA = (
    "kafka_partition INT, kafka_offset BIGINT, arrived_at TIMESTAMP, id BIGINT, text STRING, "
    "lang STRING, source STRING, created_at STRING, hashtags ARRAY<STRING>, "
    "arrival_date DATE, stream_id STRING, batch_id BIGINT"
)


@dataclass
class LandingWriter:
    """``foreachBatch`` function writing posts and rejects of one batch."""

    posts_path: str
    rejects_path: str
    stream_id: str
    keys: list[str] = field(default_factory=lambda: list(post_ops.TOPIC_KEYS))

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        carry = [*self.keys, "arrived_at"]
        decoded = decode_frame(
            spread_small_scan(batch_df.select(*carry, "value")), value="value", carry=carry
        )
        decoded = post_ops.without_post_bytes(decoded).persist()
        try:
            posts = post_ops.posts_of(decoded, carry).withColumn(
                "arrival_date", F.to_date("arrived_at")
            )
            write_batch_partition(
                posts, self.posts_path, self.stream_id, batch_id, extra_partitions=["arrival_date"]
            )
            rejects = post_ops.rejects_of(decoded, carry)
            write_batch_partition(rejects, self.rejects_path, self.stream_id, batch_id)
        finally:
            decoded.unpersist()
