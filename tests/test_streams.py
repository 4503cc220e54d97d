"""Streaming jobs, sinks and archive jobs against plain-Python results."""

from __future__ import annotations

from collections import Counter

import brute
import expected
import pytest
from compare import assert_same_rows, rows_of

from chirpstream.plans import streams

JAVA_SPACE = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def msgs(small_dir):
    return expected.topic(small_dir)


@pytest.fixture(scope="module")
def ps(msgs):
    return expected.posts(msgs)


def test_count_histories(spark, small_dir, ps):
    want = expected.window_counts(ps, lambda p: p["arrived_at"])
    for dimension, job in [("lang", streams.lang_history), ("hashtags", streams.hashtag_history), ("source", streams.source_history)]:
        rows = [(w, k, n) for d, w, k, n in want if d == dimension]
        assert_same_rows(rows_of(job(spark, small_dir)), rows, dimension)


def test_trend_history(spark, small_dir, ps):
    arrived = {(p["kafka_partition"], p["kafka_offset"]): p["arrived_at"] for p in ps}
    want = [
        (expected.window_start(arrived[(e["kafka_partition"], e["kafka_offset"])]), e["minutes"], e["minute_ts"], e["hashtags"])
        for e in expected.trend_events(ps)
    ]
    assert_same_rows(rows_of(streams.trend_history(spark, small_dir)), want)


def test_stream_post_analytics(spark, small_dir, ps):
    want = expected.stacked(expected.dimension_counts(ps))
    assert_same_rows(rows_of(streams.stream_post_analytics(spark, small_dir)), want)


def test_land_posts(spark, small_dir, ps):
    cols = ["kafka_partition", "kafka_offset", "arrived_at", "id", "text", "lang", "source", "created_at", "hashtags"]
    assert_same_rows(rows_of(streams.land_posts(spark, small_dir), cols), [tuple(p[c] for c in cols) for p in ps])


def test_streaming_minute_counts(spark, small_dir, ps):
    cube = Counter((e["minutes"], e["hashtags"]) for e in expected.trend_events(ps))
    assert_same_rows(rows_of(streams.streaming_minute_hashtag_counts(spark, small_dir)), [(*k, n) for k, n in cube.items()])


def test_topic_source_and_sinks(spark, small_dir, msgs):
    got = {(r[0], r[1]): r for r in rows_of(streams.kafka_source(spark, small_dir))}
    assert len(got) == len(msgs)
    for m in msgs:
        row = got[(m["kafka_partition"], m["kafka_offset"])]
        assert row[2] == m["arrived_at"]
        if m["reason"] != "invalid_utf8" and m["value"] is not None:
            assert row[3] == m["value"].decode("utf-8")
    assert_same_rows(rows_of(streams.kafka_publish(spark, small_dir)), [(m["value"],) for m in msgs], "publish")
    lines = []
    for m in msgs:
        if m["reason"] in ("invalid_utf8", "blank"):
            continue
        lines.append((m["value"].decode("utf-8").rstrip("\r\n"),))
    assert_same_rows(rows_of(streams.raw_archive(spark, small_dir)), lines, "archive")


def test_collector(spark, small_dir, ps):
    phrases = expected.read_rows(small_dir, "track_phrases")
    want = [(p["kafka_partition"], p["kafka_offset"], p["value"]) for p in expected.keyword_kept(ps, phrases)]
    assert_same_rows(rows_of(streams.collect_tracked_posts(spark, small_dir)), want)
