"""The message decoder against the plain-Python statement of its rules."""

from __future__ import annotations

import brute
import expected
from compare import assert_same_rows, rows_of

from chirpstream.functions.decode import decode_frame
from chirpstream.plans import topic

# Messages made up for the test: every shape of dirty value the decoder must
# classify, from trailing content and duplicate keys to invalid UTF-8.
EDGE_VALUES = [
    b'{"a":1} x',
    b'{"a":1}{"b":2}',
    b'{"a":NaN}',
    b'{"a":01}',
    b'{"a":1,/*c*/"b":2}',
    b"{'a':1}",
    b'{"id":1,"id":2}',
    b'{"id":"123\\n"}',
    b'{"id":" 12"}',
    b'{"id":99999999999999999999}',
    b'{"id":1.0}',
    b'{"id":-5}',
    b'{"id":"-5"}',
    b'{"id":"0042"}',
    b'{"id":true}',
    b'{"lang":42}',
    b'{"lang":1.5}',
    b'{"lang":true}',
    b'{"lang":null}',
    b'{"lang":[1]}',
    b'{"lang":{"a":1}}',
    b'{"lang":" en"}',
    b'{"entities":null}',
    b'{"entities":{}}',
    b'{"entities":"x"}',
    b'{"entities":[]}',
    b'{"entities":{"hashtags":null}}',
    b'{"entities":{"hashtags":"x"}}',
    b'{"entities":{"hashtags":{}}}',
    b'{"entities":{"hashtags":[{"text":"a"},{"x":1},"s",{"text":5},{"text":null},{"text":"b"},null,{"text":"a"}]}}',
    b'  {"text":"x"}\r\n',
    b"\t",
    b"",
    None,
    b"[1]",
    b'"x"',
    b"null",
    b"42",
    b"{}",
    b'{"limit":{"track":5}}',
    b'{"delete":{"status":{"id":1}}}',
    b"\xff\xfe",
    b'{"text":"caf\xc3',
    b'{"text":"caf\xe9"}',
    b'{"text":"\\u00e9\\ud83d\\ude00 e\xcc\x81"}',
    b'{"text":"a\x01b"}',
    b"\xc2\xa0{}",
    b'{"a":1}\xc2\xa0',
    b'{"source":"<a href=\\"x\\">One</a><a>Two</a>"}',
    b'{"created_at":5}',
    b'{"text":"x"}  ,',
    b'{"text":"cut short',
]


def test_edge_values_match_rules(spark):
    df = spark.createDataFrame(list(enumerate(EDGE_VALUES)), "k INT, value BINARY")
    got = rows_of(decode_frame(df, carry=["k"]), ["k", "reason", "id", "text", "lang", "source", "created_at", "hashtags"])
    want = []
    for k, value in enumerate(EDGE_VALUES):
        reason, post = brute.decode(value)
        post = post or {}
        want.append((k, reason, *(post.get(c) for c in ["id", "text", "lang", "source", "created_at", "hashtags"])))
    assert_same_rows(got, want, "edge values")


def test_archive_lines_decode_as_text(spark):
    """Archive lines are strings; a trailing carriage return is white space."""
    df = spark.createDataFrame([(1, '{"lang":"en"}\r'), (2, "\r"), (3, "")], "k INT, value STRING")
    got = rows_of(decode_frame(df, carry=["k"]), ["k", "reason", "lang"])
    assert sorted(got) == [(1, None, "en"), (2, "blank", None), (3, "blank", None)]


def test_topic_decode_matches_rules(spark, odd_dir):
    messages = expected.topic(odd_dir)
    want_posts = [
        (m["kafka_partition"], m["kafka_offset"], *(m[c] for c in ["id", "text", "lang", "source", "created_at", "hashtags"]))
        for m in expected.posts(messages)
    ]
    assert_same_rows(rows_of(topic.decode_posts(spark, odd_dir)), want_posts, "posts")
    want_rejects = [
        (m["kafka_partition"], m["kafka_offset"], m["reason"], m["value"]) for m in messages if m["reason"]
    ]
    assert_same_rows(rows_of(topic.decode_rejects(spark, odd_dir)), want_rejects, "rejects")


def test_posts_and_rejects_cover_every_message_once(spark, small_dir):
    keys = ["kafka_partition", "kafka_offset"]
    p = topic.decode_posts(spark, small_dir).select(*keys)
    r = topic.decode_rejects(spark, small_dir).select(*keys)
    every = spark.read.parquet(f"{small_dir}/post_messages.parquet").select(*keys)
    assert p.join(r, keys).count() == 0
    assert sorted(rows_of(p.unionByName(r))) == sorted(rows_of(every))


def test_decode_parses_each_message_once(spark, small_dir):
    """A filter on decoded fields must not copy the parse below the decode."""
    plan = topic.lang_counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
