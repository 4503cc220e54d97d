"""Bounded-memory estimates for very large histories.

* Top tags come from ``approx_top_k``, a frequent-items sketch with a fixed
  number of tracked items per task that merges across tasks; its count
  error is a small fraction of the total number of occurrences.  The tag
  space is split by hash into groups, each with its own sketch: a tag's
  occurrences all fall in one group, so the overall leaders are among the
  groups' leaders, and the sketches are merged by many tasks instead of one.
* Distinct tags per minute come from ``approx_count_distinct`` (HyperLogLog++)
  with a 1% relative standard deviation; small minutes are counted exactly
  by its sparse representation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items each frequent-items sketch tracks; bounds its memory.
TOP_K_TRACKED_ITEMS = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


# Hash groups of the value space, each summarised by its own sketch.
TOP_K_GROUPS = 64


def approx_top_items(
    values: DataFrame,
    column: str,
    k: int,
    tracked: int = TOP_K_TRACKED_ITEMS,
    groups: int = TOP_K_GROUPS,
) -> DataFrame:
    """``(column, est_cnt)`` for the k most frequent values, estimated."""
    group = F.pmod(F.xxhash64(F.col(column)), F.lit(groups)).alias("_group")
    sketches = values.groupBy(group).agg(
        F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(tracked)})").alias("top")
    )
    leaders = sketches.select(F.inline("top")).select(
        F.col("item").alias(column), F.col("count").cast("bigint").alias("est_cnt")
    )
    return leaders.orderBy(F.col("est_cnt").desc(), F.col(column).asc()).limit(k)


def approx_distinct_per_group(values: DataFrame, group: str, column: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct ``column`` values per ``group``."""
    return values.groupBy(group).agg(
        F.approx_count_distinct(column, rsd).cast("bigint").alias("est")
    )
