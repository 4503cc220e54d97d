"""Stored totals of the batch-count history for spans of 1, 2, 4, ... hours.

Adding up a long period batch by batch reads all of its rows.  Any stretch of whole hours is also
made of a few aligned spans whose lengths are powers of two, at most two of each length, so with
their totals at hand a ranking over a year reads about two dozen spans and the batches of the
broken hours at its ends.

A span is written once, by the first update after it has ended, and never changed.  Each update
writes a new folder whose marker file completes it, so an update that failed leaves nothing that is
read, and can be repeated.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstream.sources.folders import exists, folder_names

#: The longest spans have 2**15 hours, nearly four years.
LONGEST = 15
SCHEMA = "dimension STRING, key STRING, first_hour BIGINT, cnt BIGINT, made STRING, level INT"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_HOUR = timedelta(hours=1)

#: ``(level, first hour)``: the span of ``2**level`` hours from an hour number on.
Span = tuple[int, int]


def spans_between(first: int, end: int) -> list[Span]:
    """The fewest aligned spans that make up the hours from ``first`` to before ``end``."""
    spans = []
    while first < end:
        level = 0
        while level < LONGEST and first % (2 << level) == 0 and first + (2 << level) <= end:
            level += 1
        spans.append((level, first))
        first += 1 << level
    return spans


def _time(hour: int):
    return F.lit(_EPOCH + hour * _HOUR)


class SpanTotals:
    """Span totals kept under ``root``.

    ``history`` is always ``(dimension, key, batch_time, count)`` as stored: a row stored twice counts
    twice, null keys are keys of their own, and rows without a time belong to no period.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def updates(self) -> dict[int, str]:
        """The hours up to which complete updates went, in order, and the folder of each."""
        found = sorted(name for name in folder_names(self.spark, self.root) if name.startswith("made="))
        complete = [name for name in found if exists(self.spark, f"{self.root}/{name}/_SUCCESS")]
        return dict(sorted((int(name.removeprefix("made=").split("-")[0]), f"{self.root}/{name}") for name in complete))

    def update(self, history: DataFrame, before: datetime) -> None:
        """Store the totals of all spans that have ended by ``before``.

        Only batches since the last update are read.  Rows that are stored later for hours before
        ``before`` are not seen any more, so it should be a time that all running streams have passed.
        """
        done, until = list(self.updates()), (before - _EPOCH) // _HOUR
        if done and until <= done[-1]:
            return
        fresh = history.where(F.col("batch_time") < _time(until))
        if done:
            fresh = fresh.where(F.col("batch_time") >= _time(done[-1]))
        hours = fresh.groupBy("dimension", "key", F.expr("CAST(floor(unix_seconds(batch_time) / 3600) AS BIGINT)").alias("hour")).agg(
            F.sum("count").alias("cnt")
        )
        ended = f"filter(sequence(0, {LONGEST}), n -> shiftleft(shiftright(hour, n) + 1, n) <= {until})"
        parts = hours.select("dimension", "key", "hour", "cnt", F.explode(F.expr(ended)).alias("level")).select(
            "dimension", "key", "level", F.expr("shiftleft(shiftright(hour, level), level)").alias("first_hour"), "cnt"
        )
        if done:
            parts = parts.unionByName(self._begun_earlier(done[-1], until))
        totals = parts.groupBy("dimension", "key", "level", "first_hour").agg(F.sum("cnt").cast("bigint").alias("cnt"))
        # Sorted by time, so that a reader of one span skips most row groups of its level.
        order = ["level", "first_hour", "dimension", "key"]
        totals.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("level").parquet(
            f"{self.root}/made={until}-{uuid.uuid4().hex}"
        )

    def _begun_earlier(self, since: int, until: int) -> DataFrame:
        """What spans that end in this update hold from before it, put together from stored spans."""
        pieces = []
        for level in range(1, LONGEST + 1):
            first = since >> level << level
            if first < since and first + (1 << level) <= until:
                pieces += [(*piece, level, first) for piece in spans_between(first, since)]
        # At most LONGEST spans of at most LONGEST pieces.
        table = self.spark.createDataFrame(pieces, "level INT, first_hour BIGINT, in_level INT, in_first BIGINT")
        stored = self._stored(sorted({(level, first) for level, first, *_ in pieces}))
        return stored.join(F.broadcast(table), ["level", "first_hour"]).select(
            "dimension", "key", F.col("in_level").alias("level"), F.col("in_first").alias("first_hour"), "cnt"
        )

    def _stored(self, spans: list[Span]) -> DataFrame:
        """The stored totals of some spans; only the folders that hold them are read."""
        if not spans:
            return self.spark.createDataFrame([], SCHEMA)
        updates = self.updates()
        hours = list(updates)
        holders = {updates[hours[bisect_left(hours, first + (1 << level))]] for level, first in spans}
        rows = self.spark.read.schema(SCHEMA).option("basePath", self.root).parquet(*sorted(holders))
        return rows.where(" OR ".join(f"(level = {level} AND first_hour = {first})" for level, first in spans))

    def totals(self, history: DataFrame, start: datetime, end: datetime) -> DataFrame:
        """``(dimension, key, cnt)`` over the batches with ``start <= batch_time < end``.

        Whole hours that an update covers come from stored spans, the rest from ``history``.
        """
        done = list(self.updates())
        first, last = -((_EPOCH - start) // _HOUR), (end - _EPOCH) // _HOUR
        last = min(last, done[-1]) if done else first
        time = F.col("batch_time")
        rest = history.where((time >= F.lit(start)) & (time < F.lit(end)))
        rows = rest.select("dimension", "key", F.col("count").alias("cnt"))
        if first < last:
            broken = rest.where((time < _time(first)) | (time >= _time(last)))
            rows = broken.select("dimension", "key", F.col("count").alias("cnt")).unionByName(
                self._stored(spans_between(first, last)).select("dimension", "key", "cnt")
            )
        return rows.groupBy("dimension", "key").agg(F.sum("cnt").cast("bigint").alias("cnt"))
