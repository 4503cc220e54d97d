"""Totals of stored hours against plain sums over the batches."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

import duckdb
import pytest
from compare import assert_same_rows, rows_of
from pyspark.sql import functions as F

from chirpstream.plans import history
from chirpstream.sources.span_totals import SpanTotals, spans_between

START = datetime(2026, 1, 30, 5, tzinfo=timezone.utc)
SCHEMA = "dimension STRING, key STRING, batch_time TIMESTAMP, count BIGINT"


def test_spans_cover_each_hour_once():
    numbers = random.Random(3)
    for _ in range(300):
        first = numbers.randrange(400_000, 500_000)
        end = first + numbers.randrange(0, 20_000)
        spans = spans_between(first, end)
        assert [hour for level, start in spans for hour in range(start, start + (1 << level))] == list(range(first, end))
        assert all(start % (1 << level) == 0 for level, start in spans)
        assert len(spans) <= 2 * max(end - first, 1).bit_length()


@pytest.fixture(scope="module")
def batches(spark):
    """Made-up counts over 400 hours, with null keys, a repeated row and rows without a time."""
    numbers = random.Random(7)
    rows = [
        (numbers.choice(["lang", "source"]), numbers.choice(["en", "fr", None]), START + timedelta(seconds=numbers.randrange(400 * 3600)), n)
        for n in range(1500)
    ]
    rows += [rows[0], ("lang", "en", None, 5), ("lang", "en", START, 1)]
    return spark.createDataFrame(rows, SCHEMA).coalesce(1).cache()


def test_any_period_equals_the_plain_sum(spark, batches, tmp_path):
    totals = SpanTotals(spark, str(tmp_path))
    numbers = random.Random(11)
    for hours in (37, 38, 301):  # each update takes up spans that began before it
        totals.update(batches, START + timedelta(hours=hours, minutes=20))
        for _ in range(3):
            start = START + timedelta(minutes=numbers.randrange(-300, 20_000))
            end = start + timedelta(minutes=numbers.randrange(0, 20_000))
            inside = batches.where((F.col("batch_time") >= F.lit(start)) & (F.col("batch_time") < F.lit(end)))
            want = inside.groupBy("dimension", "key").agg(F.sum("count"))
            assert_same_rows(rows_of(totals.totals(batches, start, end)), rows_of(want))
    assert len(totals.updates()) == 3


def test_updates_read_and_write_only_what_is_new(spark, batches, tmp_path):
    totals = SpanTotals(spark, str(tmp_path))
    totals.update(batches, START + timedelta(hours=100))
    totals.update(batches, START + timedelta(hours=100))
    totals.update(batches, START + timedelta(hours=99))
    assert len(totals.updates()) == 1
    # What an update that failed left behind has no marker and is ignored.
    (tmp_path / f"made={max(totals.updates()) + 8}-0" / "level=0").mkdir(parents=True)
    assert len(totals.updates()) == 1
    totals.update(batches.limit(0), START + timedelta(hours=108))
    whole = totals.totals(batches.limit(0), START, START + timedelta(hours=108))
    want = batches.where(F.col("batch_time") < F.lit(START + timedelta(hours=100))).groupBy("dimension", "key").agg(F.sum("count"))
    assert_same_rows(rows_of(whole), rows_of(want))


def test_a_period_reads_few_spans(spark, batches, tmp_path):
    totals = SpanTotals(spark, str(tmp_path))
    totals.update(batches, START + timedelta(hours=400))
    plan = totals.totals(batches, START, START + timedelta(hours=399))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [((((" in plan or "PartitionFilters: [(level" in plan


def test_rolling_rankings(spark, small_dir, odd_dir, tmp_path):
    for folder in (small_dir, odd_dir):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for name in ("lang_batches", "tag_batches", "client_batches"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
        want = [tuple(r) for r in con.execute(history.ROLLING_RANKINGS_SQL).fetchall()]
        assert want
        kept = str(tmp_path / os.path.basename(folder))
        for _ in range(2):  # made anew, then from what is stored
            assert_same_rows(rows_of(history.rolling_rankings(spark, folder, kept)), want)


def test_rolling_rankings_of_an_empty_history(spark, small_dir, tmp_path):
    for name in ("lang_batches", "tag_batches", "client_batches"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert history.rolling_rankings(spark, str(tmp_path)).collect() == []
