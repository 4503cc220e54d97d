"""Totals behind the reports: one summary of finished batches, plus the batches since.

Rebuilding the reports from the whole stored history after every batch costs time in proportion to
the history.  Every ``fold_every`` batches, the history up to there is therefore summarised in two
tables: all-time counts per key, and tag counts per minute label.  A refresh adds the few batches
stored since.  The summary before batch 150 always covers the same batches, so a restart or a batch
processed again finds or makes the same one, and no batch rewrites what others have counted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstream.sources.folders import delete_folder, exists

TOTALS_SCHEMA = "dimension STRING, key STRING, cnt BIGINT"
CUBE_SCHEMA = "minutes STRING, hashtags STRING, cnt BIGINT"

#: ``(dimension, key, count)`` rows and ``(minutes, hashtags)`` trend rows.
History = tuple[DataFrame, DataFrame]


@dataclass
class ReportState:
    """Summaries of one run's reports, kept under ``root``.

    ``earlier(spark)`` gives the history before the run, read once for its first summary;
    ``batches(spark, first, last)`` gives the run's own batches.
    """

    root: str
    earlier: Callable[[SparkSession], History]
    batches: Callable[[SparkSession, int, int], History]
    fold_every: int = 50
    keep_summaries: int = 2
    _written: list[str] = field(default_factory=list)

    def _path(self, before: int) -> str:
        return f"{self.root.rstrip('/')}/before-{before}"

    def _complete(self, spark: SparkSession, before: int) -> bool:
        return exists(spark, f"{self._path(before)}/totals/_SUCCESS")

    def _summary(self, spark: SparkSession, before: int) -> History:
        path = self._path(before)
        return spark.read.schema(TOTALS_SCHEMA).parquet(f"{path}/totals"), spark.read.schema(CUBE_SCHEMA).parquet(f"{path}/cube")

    def _add(self, summary: History | None, rows: list[History]) -> History:
        """Count rows into a summary."""
        totals = [t.select("dimension", "key", F.col("count").alias("cnt")) for t, _ in rows]
        cells = [c.select("minutes", "hashtags", F.lit(1).cast("long").alias("cnt")) for _, c in rows]
        if summary:
            totals.append(summary[0])
            cells.append(summary[1])
        return _sum(totals, ["dimension", "key"]), _sum(cells, ["minutes", "hashtags"])

    def _fold(self, spark: SparkSession, before: int) -> None:
        """Summarise everything before a batch, from the newest earlier summary on."""
        base = next((n for n in range(before - self.fold_every, -1, -self.fold_every) if self._complete(spark, n)), None)
        summary = None if base is None else self._summary(spark, base)
        rows = [] if summary else [self.earlier(spark)]
        # Batches are read a span at a time, which is how many are ever listed together.
        rows += [self.batches(spark, n, n + self.fold_every - 1) for n in range(base or 0, before, self.fold_every)]
        totals, cube = self._add(summary, rows)
        path = self._path(before)
        # Sorted by tag, so that a report reads the row groups of its few tags.
        cube.sortWithinPartitions("hashtags", "minutes").write.mode("overwrite").parquet(f"{path}/cube")
        totals.write.mode("overwrite").parquet(f"{path}/totals")  # last: its marker completes the summary
        self._written.append(path)
        while len(self._written) > self.keep_summaries:
            delete_folder(spark, self._written.pop(0))

    def through(self, spark: SparkSession, batch_id: int) -> History:
        """``(dimension, key, cnt)`` and ``(minutes, hashtags, cnt)`` over everything up to a batch."""
        before = batch_id // self.fold_every * self.fold_every
        if not self._complete(spark, before):
            self._fold(spark, before)
        return self._add(self._summary(spark, before), [self.batches(spark, before, batch_id)])


def _sum(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.groupBy(*keys).agg(F.sum("cnt").cast("bigint").alias("cnt"))
