"""Top-k rankings and all-time totals.

A ranking orders by count descending and breaks ties by key ascending in
binary (code-point) order.  ``orderBy(...).limit(k)`` plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
reach the final merge, so the ranking never gathers all keys in one place.
The rank itself is numbered over the k survivors.  Rankings of several
dimensions at once use one window with ``row_number() <= k``, which Spark
plans with a per-task group limit before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rankings shown by the charts, per dimension.
CHART_K = {"lang": 10, "hashtags": 20, "source": 10}
# Rankings printed as the short summary, and used to pick trend lines.
SUMMARY_K = 5


def top_k(counts: DataFrame, key: str, cnt: str, k: int) -> DataFrame:
    """The k rows with the highest ``cnt``, with ``rank`` 1..k."""
    best = counts.orderBy(F.col(cnt).desc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col(cnt).desc(), F.col(key).asc())
    return best.select(key, F.row_number().over(order).cast("int").alias("rank"), cnt)


def top_k_per_dimension(counts: DataFrame, ks: dict[str, int] | None = None) -> DataFrame:
    """Rank ``(dimension, key, cnt)`` rows separately in each dimension.

    One window ranks every dimension, so the counts are computed once.  The
    filter ``rank <= k`` lets Spark insert a per-task group limit ahead of
    the window's shuffle: each task sends at most k rows per dimension, and
    no task ever holds all keys of a dimension.  Dimensions missing from
    ``ks`` are dropped.
    """
    ks = ks or CHART_K
    limit = F.lit(None).cast("int")
    for dimension, k in ks.items():
        limit = F.when(F.col("dimension") == F.lit(dimension), F.lit(k)).otherwise(limit)
    order = Window.partitionBy("dimension").orderBy(F.col("cnt").desc(), F.col("key").asc())
    ranked = counts.where(F.col("dimension").isin(list(ks))).select(
        "dimension", "key", F.row_number().over(order).cast("int").alias("rank"), "cnt"
    )
    return ranked.where(F.col("rank") <= F.lit(max(ks.values()))).where(F.col("rank") <= limit)


def history_totals(history: DataFrame, key: str = "key") -> DataFrame:
    """All-time totals of a batch-count table: the sum of ``count`` per key."""
    return history.groupBy(key).agg(F.sum("count").cast("bigint").alias("cnt"))


def stacked_history_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Totals of several batch-count tables as ``(dimension, key, cnt)``.

    ``tables`` maps a dimension name to its history with a ``key`` column.
    """
    parts = [
        t.select(F.lit(d).alias("dimension"), "key", "count")
        for d, t in tables.items()
    ]
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.groupBy("dimension", "key").agg(F.sum("count").cast("bigint").alias("cnt"))
