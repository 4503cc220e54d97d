"""Property: counts do not depend on how messages are split into batches."""

from __future__ import annotations

import json
from collections import Counter

import brute
import expected
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chirpstream.operators import counts, posts

LANGS = st.sampled_from(["en", "EN", " en", "en-gb", "ja", "", "und", None, 42])
TAGS = st.lists(st.sampled_from(["AI", "ai", "Ai", "ML", "IA", "café", "ＡＩ", "人工知能", "x_1", ""]), max_size=4)
SOURCES = st.sampled_from(
    ['<a href="x">App</a>', '<a href="y">Other &amp; Co</a>', "web", '<a>One</a><a>Two</a>', None]
)


@st.composite
def message(draw):
    """A made-up topic message: a post, a notice or a broken value."""
    kind = draw(st.sampled_from(["post", "post", "post", "notice", "broken", "blank"]))
    if kind == "notice":
        return b'{"limit":{"track":1}}'
    if kind == "broken":
        return b'{"lang":"en","entities":'
    if kind == "blank":
        return b"  "
    doc = {"id": draw(st.integers(0, 50)), "text": "t", "created_at": "Mon Mar 02 00:00:44 +0000 2026"}
    lang = draw(LANGS)
    if lang is not None:
        doc["lang"] = lang
    source = draw(SOURCES)
    if source is not None:
        doc["source"] = source
    doc["entities"] = {"hashtags": [{"text": t} for t in draw(TAGS)]}
    return json.dumps(doc, ensure_ascii=draw(st.booleans())).encode("utf-8")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    msgs=st.lists(message(), min_size=1, max_size=30),
    batches=st.lists(st.integers(0, 3), min_size=30, max_size=30),
)
def test_batch_split_invariance(spark, msgs, batches):
    rows = [(0, i, batches[i], m) for i, m in enumerate(msgs)]
    df = spark.createDataFrame(rows, "kafka_partition INT, kafka_offset BIGINT, batch INT, value BINARY")
    decoded = posts.decode_posts(df, extra=["batch"])
    per_batch = counts.dimension_counts(decoded, group=["batch"]).collect()
    total = Counter()
    for r in per_batch:
        total[(r["dimension"], r["key"])] += r["cnt"]
    ps = [p for _, p in (brute.decode(m) for m in msgs) if p is not None]
    want = {(d, k): n for d, k, n in expected.stacked(expected.dimension_counts(ps))}
    assert dict(total) == want


JSONISH = st.lists(
    st.sampled_from(
        ['{', '}', '[', ']', '"', ':', ',', ' ', '\n', '\r', 'null', 'true', '1', '-2', '1e5', '"id"', '"lang"',
         '"en"', '"entities"', '"hashtags"', '"text"', '"AI"', '"\\u00e9"', '\\', 'é', 'x', '{}', '[]']
    ),
    max_size=14,
).map(lambda parts: "".join(parts).encode("utf-8"))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.binary(max_size=12), JSONISH, message()), min_size=1, max_size=200))
def test_decoder_follows_the_rules_on_any_bytes(spark, values):
    """Made-up byte strings: every one decodes exactly as the rules say, none fails the job."""
    from chirpstream.functions.decode import decode_frame

    df = spark.createDataFrame(list(enumerate(values)), "k INT, value BINARY")
    rows = decode_frame(df, carry=["k"]).collect()
    assert len(rows) == len(values)
    for r in rows:
        got = (r["reason"], None if r["reason"] else {c: r[c] for c in ["id", "text", "lang", "source", "created_at", "hashtags"]})
        assert got == brute.decode(values[r["k"]]), values[r["k"]]
