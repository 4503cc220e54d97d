"""Summaries behind the reports, with made-up counts."""

from __future__ import annotations

from collections import Counter

import pytest

from chirpstream.streaming.report_state import ReportState

COUNTS, TREND = "dimension string, key string, count long", "minutes string, hashtags string"


@pytest.fixture
def history(spark):
    """Batch ``n`` counts ``n`` of its key; every third batch had no posts."""

    def rows(numbers):
        numbers = [n for n in numbers if n % 3]
        return (
            spark.createDataFrame([("lang", f"k{n % 2}", n) for n in numbers], COUNTS),
            spark.createDataFrame([(f"m{n % 4}", "AI") for n in numbers], TREND),
        )

    return rows


def test_summaries_and_recent_batches_add_up(spark, history, tmp_path):
    read = []

    def batches(_, first, last):
        read.append((first, last))
        return history(range(first, last + 1))

    def state():  # as after a restart
        return ReportState(str(tmp_path), lambda _: history([100, 101]), batches, fold_every=4)

    running = state()
    for batch in [0, 1, 2, 3, 5, 5, 8, 9, 21, 20, 22]:  # some are processed again, some were empty
        running = state() if batch in (5, 9) else running
        totals, cube = running.through(spark, batch)
        seen = [n for n in [100, 101, *range(batch + 1)] if n % 3]
        counted = Counter()
        for n in seen:
            counted[f"k{n % 2}"] += n
        assert {r["key"]: r["cnt"] for r in totals.collect()} == counted
        assert {r["minutes"]: r["cnt"] for r in cube.collect()} == Counter(f"m{n % 4}" for n in seen)
    assert max(last - first for first, last in read) < 4
