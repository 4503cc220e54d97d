"""Related and rising hashtags, phrase lookup and deletion notices on small rows."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from chirpstream.operators.deletions import deleted_ids, purge_lines, without_deleted
from chirpstream.operators.discovery import related_hashtags, rising_hashtags
from chirpstream.operators.keyword import keyword_filter, phrase_match_counts


def test_related_hashtags(spark):
    posts = [("en", ["AI", "ml", "AI"]), ("en", ["ml", "AI"]), ("en", ["ml", "ai"]), ("en", []), ("en", None), ("de", ["AI", "x"])]
    found = {tuple(row) for row in related_hashtags(spark.createDataFrame(posts, "lang string, hashtags array<string>")).collect()}
    assert found == {("AI", "ml", 2, 2 / 3), ("ai", "ml", 1, 1 / 3)}


def test_rising_hashtags(spark):
    start = datetime(2026, 2, 1, 12)
    events = [(start + timedelta(days=day), "steady") for day in range(9)]
    events += [(start + timedelta(days=8), "new")] * 3 + [(start, "old")] * 5 + [(start + timedelta(days=8), "old"), (None, "x")]
    frame = spark.createDataFrame(events, "minute_ts timestamp, hashtags string")
    last = [tuple(row)[1:] for row in rising_hashtags(frame).where("day = '2026-02-09'").orderBy("rank").collect()]
    # The first day lies eight days before the last and no longer counts.
    assert last == [("new", 1, 3, 0, 4.0), ("old", 2, 1, 0, 2.0), ("steady", 3, 1, 7, 1.0)]
    assert rising_hashtags(frame, k=1).count() == 9


def test_phrases_share_tokens_and_repeat_them(spark):
    posts = spark.createDataFrame([(1, "Spark on Spark!"), (2, "big data, Spark"), (3, None), (4, "")], "id int, text string")
    phrases = spark.createDataFrame(
        [(1, "spark spark", None), (2, "spark data", None), (3, "?!", None), (4, "data", "2026-01-01")],
        "phrase_id long, phrase string, removed_at string",
    )
    counts = {row["phrase_id"]: row["posts"] for row in phrase_match_counts(posts, phrases, ["id"]).collect()}
    assert counts == {1: 2, 2: 1, 3: 0, 4: 1}
    assert sorted(row["id"] for row in keyword_filter(posts, phrases, ["id"]).collect()) == [1, 2]
    assert keyword_filter(posts, phrases.where("phrase_id >= 3"), ["id"]).count() == 0


# Deletion notices made up for the test; the last four name no post.
NOTICES = [
    {"delete": {"status": {"id": 9007199254740993}}},
    {"delete": {"status": {"id": "12"}}, "entities": 5},
    {"delete": {"status": {"id": 1.5}}},
    {"delete": {"status": {"id": "x"}}},
    {"delete": 7},
    {"limit": {"track": 12}},
]


@pytest.fixture
def deleted(spark):
    rows = [(json.dumps(notice),) for notice in [*NOTICES, NOTICES[0], [NOTICES[0]]]]
    return deleted_ids(spark.createDataFrame([*rows, ("{",), (None,)], "value string"))


def test_deleted_posts_and_their_lines_go(spark, deleted):
    assert sorted(row["id"] for row in deleted.collect()) == [12, 9007199254740993]
    posts = spark.createDataFrame([(12, "a"), (13, "b"), (None, "c")], "id long, text string")
    assert {row["text"] for row in without_deleted(posts, deleted).collect()} == {"b", "c"}
    lines = ['{"id": "12"}', '{"id": 9007199254740992}', "", "{cut", '{"id": 12}']
    archive = spark.createDataFrame([("f", n, line) for n, line in enumerate(lines)], "file_name string, line_no long, line string")
    assert sorted(row["line_no"] for row in purge_lines(archive, deleted).collect()) == [1, 2, 3]
