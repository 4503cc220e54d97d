"""How complete collected files are.

The service withholds posts above its rate limit and sends notices, ``{"limit": {"track": n}}``, with
the number withheld since the collector connected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def withheld_per_file(notices: DataFrame) -> DataFrame:
    """``(file_name, withheld)`` from notices ``(file_name, line_no, track)``.

    A notice adds what its number grew by since the collector's previous notice, which may be in an
    earlier file; a smaller number means a new connection and counts whole.  The collector is the first
    folder of the file's name.
    """
    # Notices are put in order file by file, and files by their last notice, so no task orders all
    # notices of a collector.
    in_file = Window.partitionBy("file_name").orderBy("line_no")
    ends = notices.groupBy("file_name").agg(F.max_by("track", "line_no").alias("last"))
    files = Window.partitionBy(F.substring_index("file_name", "/", 1)).orderBy("file_name")
    before = ends.select("file_name", F.lag("last").over(files).alias("before_file"))
    known = F.coalesce(F.lag("track").over(in_file), F.col("before_file"), F.lit(0))
    added = notices.join(before, "file_name").withColumn("known", known)
    grown = F.when(F.col("track") >= F.col("known"), F.col("track") - F.col("known")).otherwise(F.col("track"))
    return added.groupBy("file_name").agg(F.sum(grown).alias("withheld"))


def file_coverage(lines: DataFrame) -> DataFrame:
    """``(file_name, posts, withheld, coverage)`` from decoded lines ``(file_name, line_no, id, track)``.

    ``posts`` counts distinct ids; ``coverage`` is their share of posts and withheld ones together, null for a
    file with neither.
    """
    posts = lines.groupBy("file_name", "id").agg(F.lit(1)).groupBy("file_name").agg(F.count("id").alias("posts"))
    withheld = withheld_per_file(lines.where("track IS NOT NULL").select("file_name", "line_no", "track"))
    counted = posts.join(withheld, "file_name", "left").withColumn("withheld", F.coalesce("withheld", F.lit(0)).cast("bigint"))
    return counted.withColumn("coverage", F.expr("posts / nullif(posts + withheld, 0)"))
