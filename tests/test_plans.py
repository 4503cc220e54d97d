"""Physical plan shapes the jobs rely on for scale."""

from __future__ import annotations

import pytest

from chirpstream.plans import history, keywords, topic, windows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def final_plan(df) -> str:
    """The adaptive plan as it ran (collecting runs the frame's own execution)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_flagship_decodes_once_and_broadcasts_top_tags(spark, small_dir):
    df = topic.top_hashtag_trend(spark, small_dir)
    plan = final_plan(df)
    assert plan.count("parseJson") == 1, plan
    assert "ReusedExchange" in plan
    assert "BroadcastHashJoin" in plan


def test_period_filter_reaches_the_scan(spark, small_dir):
    plan = history.period_rankings(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(batch_time), GreaterThanOrEqual(batch_time" in plan


def test_history_scans_read_only_needed_columns(spark, small_dir):
    plan = history.top_langs(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<lang:string,count:bigint>" in plan


@pytest.mark.parametrize("job", [topic.topic_rankings, history.all_time_rankings, keywords.keyword_filtered_counts])
def test_three_dimension_jobs_decode_once(spark, small_dir, job):
    """All three leaderboards come from one counting pass and one ranking window."""
    plan = final_plan(job(spark, small_dir))
    assert plan.count("parseJson") == 1, plan
    assert "WindowGroupLimit" in plan or job is keywords.keyword_filtered_counts


def test_topic_counts_read_only_the_message_bytes(spark, small_dir):
    plan = topic.lang_counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary>" in plan


def test_snapshots_stay_in_the_jvm(spark, small_dir):
    plan = final_plan(windows.batch_ranking_snapshots(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
