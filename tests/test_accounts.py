"""Accounts and clients: who sends the posts."""

from __future__ import annotations

import json

import pytest

from chirpstream.functions.decode import decode_frame
from chirpstream.operators.accounts import account_shares, client_lang_mix

# Posts made up for the test: account 7 posts twice in one minute, once with its id as text.
POSTS = [
    {"user": {"id": 7}, "lang": "en", "source": "<a>Bot</a>", "created_at": "Mon Mar 02 00:00:44 +0000 2026",
     "entities": {"hashtags": [{"text": "AI"}, {"text": "é"}]}},
    {"user": {"id": "7"}, "lang": "en", "source": "<a>Bot</a>", "created_at": "Mon Mar 02 00:00:59 +0000 2026"},
    {"user": {"id": 8}, "lang": "de", "source": "<a>Web</a>", "created_at": "Mon Mar 02 00:00:01 +0000 2026",
     "entities": {"hashtags": [{"text": "AI"}]}},
    {"user": "gone", "lang": "en", "created_at": None},
    {"limit": {"track": 1}},
]


@pytest.fixture
def posts(spark):
    rows = [(json.dumps(post),) for post in POSTS]
    return decode_frame(spark.createDataFrame(rows, "value string"), with_account=True).where("reason IS NULL")


def test_client_lang_mix(posts):
    found = {tuple(row) for row in client_lang_mix(posts).collect()}
    assert found == {("Bot", "en", 2, 1), ("Web", "de", 1, 1), (None, "en", 1, 0)}


def test_account_shares(posts):
    found = {row["user_id"]: row for row in account_shares(posts).collect()}
    assert set(found) == {7, 8}
    assert (found[7]["posts"], found[7]["tags"], found[7]["minutes"]) == (2, 1, 1)
    assert found[7]["post_share"] == pytest.approx(2 / 3)
    assert (found[8]["tags"], found[8]["tag_share"], found[8]["minute_share"]) == (0, 0.0, 1.0)


def test_shares_of_nothing_are_null(spark):
    row = spark.createDataFrame([('{"user": {"id": 1}}',)], "value string")
    (found,) = account_shares(decode_frame(row, with_account=True)).collect()
    assert (found["post_share"], found["tag_share"], found["minute_share"]) == (1.0, None, None)
