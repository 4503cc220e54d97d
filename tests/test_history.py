"""History jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from compare import assert_same_rows, rows_of

from chirpstream.plans import history, streams

HISTORY_TABLES = ["lang_batches", "tag_batches", "client_batches", "trend_rows"]


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in HISTORY_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


CASES = [
    (history.top_langs, history.ALL_TIME_LANG_RANKING_SQL),
    (history.top_hashtags, history.ALL_TIME_HASHTAG_RANKING_SQL),
    (history.top_sources, history.ALL_TIME_CLIENT_RANKING_SQL),
    (history.history_totals, history.ALL_TIME_TOTALS_SQL),
    (history.period_rankings, history.DEFAULT_PERIOD_RANKINGS_SQL),
    (history.history_sql, history.DAILY_LANG_TOTALS_REFERENCE_SQL),
    (history.history_hashtag_series, history.STORED_AI_SERIES_SQL),
    (history.history_minute_hashtag_counts, history.STORED_MINUTE_HASHTAG_COUNTS_SQL),
    (history.history_top_hashtag_trend, history.STORED_TOP5_HASHTAG_TREND_SQL),
    (history.history_batch_audit, history.BATCH_AUDIT_SQL),
    (history.history_compaction, history.DEDUPLICATED_HISTORY_SQL),
    (streams.report_refresh, history.REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_history_job_matches_sql(spark, data_root, job, sql, scale):
    tables_dir = os.path.join(data_root, scale)
    assert_same_rows(rows_of(job(spark, tables_dir)), duck_rows(tables_dir, sql), job.__name__)


def test_summary_sizes(spark, odd_dir):
    """The summaries take the five best of the same ranking."""
    for job in (history.top_langs, history.top_hashtags, history.top_sources):
        full = rows_of(job(spark, odd_dir))
        five = rows_of(job(spark, odd_dir, k=5))
        assert sorted(five, key=lambda r: r[1]) == sorted(full, key=lambda r: r[1])[:5]


def test_totals_are_split_invariant(spark, odd_dir):
    """Summing any split of the stored rows separately gives the same totals."""
    from collections import Counter

    from pyspark.sql import functions as F

    from chirpstream.operators import rankings
    from chirpstream.sources import tables

    hist = tables.batch_history(spark, odd_dir, "lang")
    whole = dict(rows_of(rankings.history_totals(hist)))
    total = Counter()
    for i in range(3):
        part = hist.where(F.pmod(F.col("batch_id"), F.lit(3)) == i)
        for k, n in rows_of(rankings.history_totals(part)):
            total[k] += n
    assert dict(total) == whole


def test_compaction_stays_and_writes_only_days_that_need_it(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    from chirpstream.operators import compaction
    from chirpstream.sources import tables

    stored = tables.read_table(spark, odd_dir, "lang_batches")
    name, root = "compacted_langs", str(tmp_path)
    assert compaction.import_history(spark, name, stored, root, "odd")
    assert_same_rows(rows_of(spark.table(name).drop("day")), rows_of(stored))
    repeated = stored.groupBy(*stored.columns).agg(F.count("*").alias("copies")).where("copies > 1").selectExpr("string(date(batch_time))").distinct()
    days = sorted(d for (d,) in repeated.collect())
    before = set(spark.table(name).inputFiles())
    assert days and compaction.compact_history(spark, name, root) == days
    after = set(spark.table(name).inputFiles())
    assert {f.split("day=")[1][:10] for f in before - after} == set(days)
    # Neither a second compaction nor the same source again changes anything.
    assert compaction.compact_history(spark, name, root) == []
    assert not compaction.import_history(spark, name, stored, root, "odd")
    assert set(spark.table(name).inputFiles()) == after
    assert_same_rows(rows_of(spark.table(name).drop("day")), rows_of(stored.distinct()))
