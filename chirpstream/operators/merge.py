"""Upserting posts from the topic and the archive into one post table.

One row per post id.  A topic copy beats any archive copy; among topic
copies the latest (arrived_at, kafka_partition, kafka_offset) wins, among
archive copies the greatest (file_name, line_no).  The choice is a
``max_by`` over a sortable struct, an aggregate that combines partially in
each task, so an id delivered many times never gathers its copies in one
place.  The table keeps the provenance columns, so merging the same input
again, or new input later, applies the same rule, and only the parts of the
table in which a post changes are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstream.operators.deletions import without_deleted
from chirpstream.sources import catalog

POST_TABLE_COLUMNS = ["id", "origin", "text", "lang", "source", "created_at", "hashtags"]
PROVENANCE = ["arrived_at", "kafka_partition", "kafka_offset", "file_name", "line_no"]
_FIELDS = ["text", "lang", "source", "created_at", "hashtags"]


def candidates(topic_posts: DataFrame, archive_posts: DataFrame) -> DataFrame:
    """Copies with an id from both sides, with origin and provenance."""
    topic = topic_posts.where(F.col("id").isNotNull()).select(
        "id",
        F.lit("topic").alias("origin"),
        *_FIELDS,
        "arrived_at",
        "kafka_partition",
        "kafka_offset",
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
    )
    archive = archive_posts.where(F.col("id").isNotNull()).select(
        "id",
        F.lit("archive").alias("origin"),
        *_FIELDS,
        F.lit(None).cast("timestamp").alias("arrived_at"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"),
        "file_name",
        "line_no",
    )
    return topic.unionByName(archive)


def _rank() -> Column:
    """What decides between copies of a post; the greatest wins."""
    return F.struct((F.col("origin") == "topic").alias("from_topic"), *PROVENANCE)


def resolve(copies: DataFrame) -> DataFrame:
    """The winning copy per id."""
    payload = F.struct("origin", *_FIELDS, *PROVENANCE)
    best = copies.groupBy("id").agg(F.max_by(payload, _rank()).alias("p"))
    return best.select("id", *[F.col(f"p.{c}").alias(c) for c in ["origin", *_FIELDS, *PROVENANCE]])


def _slice(span: int):
    return F.expr(f"id div {span}L")


def _create(spark: SparkSession, table: str, base: str, posts: DataFrame, slice_posts: int) -> None:
    """An empty post table whose slices, ranges of ids, hold about ``slice_posts`` posts each."""
    low, high, number = posts.agg(F.min("id"), F.max("id"), F.count("*")).first()
    span = ((high or 0) - (low or 0)) // max(1, -(-number // slice_posts)) + 1
    like = posts.withColumn("slice", F.lit(0).cast("bigint"))
    catalog.create_partitioned(spark, table, like, "slice", base, {"id_span": str(span)})


def merge_into(
    spark: SparkSession,
    base: str,
    new_copies: DataFrame,
    table: str,
    deleted: DataFrame | None = None,
    slice_posts: int = 1_000_000,
) -> int:
    """Merge ``new_copies`` into the post table ``table``, which is created if it is missing.

    Posts whose ``id`` is in ``deleted`` go, stored ones as well.  The table is partitioned by
    slices, ranges of ids.  As ids are given in order of time, new posts fall into the last slices and
    a late or deleted one changes one slice.  Only slices in which something changes are written again
    (below ``base``); returns their number, 0 when everything was merged before.  ``slice_posts``
    applies to a new table.
    """
    incoming = resolve(new_copies)
    if deleted is not None:
        incoming = without_deleted(incoming, deleted)
    path = catalog.version_path(f"{base.rstrip('/')}/incoming")
    incoming.write.parquet(path)  # read to find the slices, and to fill them
    incoming = spark.read.schema(incoming.schema).parquet(path)
    if not spark.catalog.tableExists(table):
        _create(spark, table, base, incoming, slice_posts)
    slice_of = _slice(int(catalog.table_property(spark, table, "id_span")))
    incoming = incoming.withColumn("slice", slice_of)
    ids = incoming.select("slice") if deleted is None else incoming.select("slice").union(deleted.select(slice_of))
    near = [n for (n,) in ids.distinct().collect()]
    # Only ids and origins of these slices are read to see what changes.
    stored = spark.table(table).where(F.col("slice").isin(near))
    held = stored.select("slice", "id", _rank().alias("held"))
    changed = incoming.select("slice", "id", _rank().alias("rank")).join(held, ["slice", "id"], "left").where("held IS NULL OR rank > held")
    slices = changed.select("slice")
    if deleted is not None:
        slices = slices.union(held.join(deleted, "id", "left_semi").select("slice"))
    touched = [n for (n,) in slices.distinct().collect()]
    if not touched:
        return 0
    copies = stored.select(*incoming.columns).unionByName(incoming).where(F.col("slice").isin(touched))
    merged = resolve(copies)
    if deleted is not None:
        merged = without_deleted(merged, deleted)
    # A look-up of single posts skips the row groups that cannot hold them.
    catalog.swap_partitions(
        spark, table, merged.withColumn("slice", slice_of), base, replaced=touched, options={"parquet.bloom.filter.enabled#id": "true"}
    )
    return len(touched)
