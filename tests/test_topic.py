"""Topic jobs against plain-Python results over the tables with odd rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import brute
import expected
import pytest
from compare import assert_same_rows, rows_of

from chirpstream.plans import keywords, topic, windows


@pytest.fixture(scope="module")
def msgs(odd_dir):
    return expected.topic(odd_dir)


@pytest.fixture(scope="module")
def ps(msgs):
    return expected.posts(msgs)


def key(p):
    return (p["kafka_partition"], p["kafka_offset"])


def test_project_fields(spark, odd_dir, ps):
    want = [(*key(p), p["lang"], p["id"], p["source"]) for p in ps if p["lang"] is not None]
    assert_same_rows(rows_of(topic.project_fields(spark, odd_dir)), want)


def test_project_fields_nested_path(spark, odd_dir, ps):
    df = topic.project_fields(spark, odd_dir, required="entities.hashtags.text", others=("lang",))
    want = [(*key(p), p["hashtags"], p["lang"]) for p in ps if p["hashtags"] is not None]
    assert_same_rows(rows_of(df), want)


def test_language_filter(spark, odd_dir, ps):
    want = [(*key(p), p["id"], p["lang"]) for p in ps if p["lang"] == "en"]
    assert_same_rows(rows_of(topic.language_filter(spark, odd_dir)), want)
    want_ja = [(*key(p), p["id"], p["lang"]) for p in ps if p["lang"] == "ja"]
    assert_same_rows(rows_of(topic.language_filter(spark, odd_dir, lang="ja")), want_ja)


def test_explode_and_ascii_filter(spark, odd_dir, ps):
    rows = [(*key(p), i, p["id"], t) for p in ps for i, t in enumerate(p["hashtags"] or [])]
    assert_same_rows(rows_of(topic.explode_hashtags(spark, odd_dir)), rows, "explode")
    ascii_rows = [r for r in rows if brute.is_ascii(r[4])]
    assert_same_rows(rows_of(topic.ascii_filter(spark, odd_dir)), ascii_rows, "ascii")


def test_source_labels(spark, odd_dir, ps):
    want = [(*key(p), p["id"], brute.source_label(p["source"])) for p in ps]
    assert_same_rows(rows_of(topic.source_labels(spark, odd_dir)), want)


def test_minute_buckets(spark, odd_dir, ps):
    want = [(*key(p), p["id"], brute.minute_label(p["created_at"]), brute.minute_time(p["created_at"])) for p in ps]
    assert_same_rows(rows_of(topic.minute_buckets(spark, odd_dir)), want)


def test_trend_events(spark, odd_dir, ps):
    cols = ["kafka_partition", "kafka_offset", "pos", "minutes", "minute_ts", "hashtags"]
    want = [tuple(e[c] for c in cols) for e in expected.trend_events(ps)]
    assert_same_rows(rows_of(topic.trend_events(spark, odd_dir), cols), want)


def test_counts(spark, odd_dir, ps):
    assert_same_rows(rows_of(topic.lang_counts(spark, odd_dir)), list(expected.lang_counts(ps).items()), "lang")
    assert_same_rows(rows_of(topic.hashtag_counts(spark, odd_dir)), list(expected.hashtag_counts(ps).items()), "tags")
    assert_same_rows(
        rows_of(topic.hashtag_counts_letters_only(spark, odd_dir)),
        list(expected.hashtag_counts(ps, letters_only=True).items()),
        "letters",
    )
    assert_same_rows(rows_of(topic.source_counts(spark, odd_dir)), list(expected.source_counts(ps).items()), "source")


def test_non_ascii_and_unlabeled(spark, odd_dir, ps):
    non_ascii = Counter(t for t in expected.english_tags(ps) if not brute.is_ascii(t))
    assert_same_rows(rows_of(topic.non_ascii_hashtags(spark, odd_dir)), list(non_ascii.items()), "non-ascii")
    unlabeled = Counter(
        p["source"] for p in ps if p["source"] is not None and brute.source_label(p["source"]) is None
    )
    assert_same_rows(rows_of(topic.unlabeled_sources(spark, odd_dir)), list(unlabeled.items()), "unlabeled")


def test_hashtag_series(spark, odd_dir, ps):
    events = expected.trend_events(ps)
    for tag in ["AI", "ai"]:
        by_label = Counter(e["minutes"] for e in events if e["hashtags"] == tag)
        assert_same_rows(rows_of(topic.hashtag_series(spark, odd_dir, tag=tag)), list(by_label.items()), tag)
        by_time = Counter(e["minute_ts"] for e in events if e["hashtags"] == tag and e["minute_ts"] is not None)
        assert_same_rows(rows_of(topic.hashtag_series_by_time(spark, odd_dir, tag=tag)), list(by_time.items()), tag)


@pytest.mark.parametrize("k", [5, 2])
def test_top_hashtag_trend(spark, odd_dir, ps, k):
    top = [t for t, _, _ in expected.top_k(expected.hashtag_counts(ps), k)]
    events = expected.trend_events(ps)
    by_label = Counter((e["hashtags"], e["minutes"]) for e in events if e["hashtags"] in top)
    got = rows_of(topic.top_hashtag_trend(spark, odd_dir, k=k))
    assert_same_rows(got, [(t, m, n) for (t, m), n in by_label.items()], "by label")
    by_time = Counter(
        (e["hashtags"], e["minute_ts"]) for e in events if e["hashtags"] in top and e["minute_ts"] is not None
    )
    got = rows_of(topic.top_hashtag_trend_by_time(spark, odd_dir, k=k))
    assert_same_rows(got, [(t, m, n) for (t, m), n in by_time.items()], "by time")


def test_minute_cube_and_minute_leaders(spark, odd_dir, ps):
    events = expected.trend_events(ps)
    cube = Counter((e["minutes"], e["hashtags"]) for e in events)
    assert_same_rows(rows_of(topic.minute_hashtag_counts(spark, odd_dir)), [(*k, n) for k, n in cube.items()])
    per_minute = defaultdict(Counter)
    for e in events:
        if e["minute_ts"] is not None:
            per_minute[e["minute_ts"]][e["hashtags"]] += 1
    want = [(m, r, t, n) for m, c in per_minute.items() for t, r, n in expected.top_k(c, 5)]
    assert_same_rows(rows_of(topic.minute_top_hashtags(spark, odd_dir)), want)


def test_topic_rankings(spark, odd_dir, ps):
    counts = expected.dimension_counts(ps)
    want = [(d, key_, r, n) for d, k in [("lang", 10), ("hashtags", 20), ("source", 10)] for key_, r, n in expected.top_k(counts[d], k)]
    assert_same_rows(rows_of(topic.topic_rankings(spark, odd_dir)), want, "default k")
    small = {"lang": 5, "hashtags": 5, "source": 5}
    want5 = [(d, key_, r, n) for d in small for key_, r, n in expected.top_k(counts[d], 5)]
    assert_same_rows(rows_of(topic.topic_rankings(spark, odd_dir, ks=small)), want5, "k=5")


def test_redeliveries_and_distinct_posts(spark, odd_dir, ps):
    by_id = defaultdict(list)
    for p in ps:
        if p["id"] is not None:
            by_id[p["id"]].append(p["arrived_at"])
    want = [(i, len(a), min(a), max(a)) for i, a in by_id.items() if len(a) >= 2]
    assert_same_rows(rows_of(topic.redelivered_posts(spark, odd_dir)), want, "redelivered")
    ids, nulls = defaultdict(set), Counter()
    for p in ps:
        if p["lang"] is None:
            continue
        if p["id"] is None:
            nulls[p["lang"]] += 1
        else:
            ids[p["lang"]].add(p["id"])
    langs = set(ids) | set(nulls)
    assert_same_rows(
        rows_of(topic.dedup_lang_counts(spark, odd_dir)),
        [(lang, len(ids[lang]) + nulls[lang]) for lang in langs],
        "distinct",
    )


def test_approx_top_hashtags_within_bounds(spark, odd_dir, ps):
    exact = expected.hashtag_counts(ps)
    n = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    got = dict(rows_of(topic.approx_top_hashtags(spark, odd_dir)))
    assert len(got) <= 20
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * n
        assert exact[tag] >= c20 - 0.002 * n
    for tag, cnt in exact.items():
        if cnt > c20 + 0.002 * n:
            assert tag in got


def test_approx_distinct_per_minute_within_bounds(spark, odd_dir, ps):
    per_minute = defaultdict(set)
    for e in expected.trend_events(ps):
        per_minute[e["minutes"]].add(e["hashtags"])
    got = dict(rows_of(topic.approx_distinct_hashtags_per_minute(spark, odd_dir)))
    assert set(got) == set(per_minute)
    for m, tags in per_minute.items():
        exact = len(tags)
        assert abs(got[m] - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_interval_counts(spark, odd_dir, ps):
    want = expected.window_counts(ps, lambda p: brute.created_time(p["created_at"]))
    assert_same_rows(rows_of(windows.interval_counts(spark, odd_dir)), want, "creation windows")
    want = expected.window_counts(ps, lambda p: p["arrived_at"])
    assert_same_rows(rows_of(windows.arrival_interval_counts(spark, odd_dir)), want, "arrival windows")


def test_late_arrivals(spark, odd_dir, ps):
    groups = defaultdict(list)
    for p in ps:
        created = brute.created_time(p["created_at"])
        if created is None:
            continue
        delay = (p["arrived_at"] - created).total_seconds()
        groups[created.replace(minute=0, second=0)].append(int(delay // 1))
    want = [(h, len(d), sum(1 for x in d if x > 60), max(d)) for h, d in groups.items()]
    assert_same_rows(rows_of(windows.late_arrivals(spark, odd_dir)), want)


def test_batch_ranking_snapshots(spark, small_dir):
    msgs = expected.topic(small_dir)
    batches = sorted({expected.window_start(m["arrived_at"]) for m in msgs})
    want = []
    for b in batches:
        end = b.timestamp() + 10
        seen = [p for p in expected.posts(msgs) if expected.window_start(p["arrived_at"]).timestamp() < end]
        want += [(b, r, lang, n) for lang, r, n in expected.top_k(expected.lang_counts(seen), 10)]
    assert_same_rows(rows_of(windows.batch_ranking_snapshots(spark, small_dir)), want)


def test_keyword_jobs(spark, odd_dir, ps):
    phrases = expected.read_rows(odd_dir, "track_phrases")
    kept = expected.keyword_kept(ps, phrases)
    assert_same_rows(rows_of(keywords.keyword_filter(spark, odd_dir)), [(*key(p), p["id"], p["text"]) for p in kept])
    want = [
        (ph["phrase_id"], ph["phrase"], sum(1 for p in ps if expected.tokens_match(p["text"], ph["phrase"])))
        for ph in phrases
    ]
    assert_same_rows(rows_of(keywords.phrase_match_counts(spark, odd_dir)), want, "per phrase")
    assert_same_rows(
        rows_of(keywords.keyword_filtered_counts(spark, odd_dir)),
        expected.stacked(expected.dimension_counts(kept)),
        "filtered counts",
    )


def test_counts_do_not_depend_on_batch_split(spark, small_dir):
    """Counting any split of the messages separately and adding gives the same totals."""
    from pyspark.sql import functions as F

    from chirpstream.operators import counts, posts

    messages = spark.read.parquet(f"{small_dir}/post_messages.parquet")
    whole = rows_of(counts.dimension_counts(posts.decode_posts(messages)))
    for parts in (2, 3, 7):
        split = [messages.where(F.pmod(F.col("kafka_offset"), F.lit(parts)) == i) for i in range(parts)]
        partial = [counts.dimension_counts(posts.decode_posts(s)) for s in split]
        total = Counter()
        for df in partial:
            for d, k, n in rows_of(df):
                total[(d, k)] += n
        assert_same_rows([(d, k, n) for (d, k), n in total.items()], whole, f"{parts} parts")
