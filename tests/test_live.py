"""The live jobs started from the command line, over a landed topic."""

from __future__ import annotations

from collections import Counter

import expected
import pytest
from compare import assert_same_rows, rows_of

from chirpstream import live
from chirpstream.plans import streams


def test_arguments():
    args = live.parse(["analyse", "--servers", "broker:9092", "--root", "/shared/posts/", "--interval", "5"])
    assert (args.topic, args.checkpoint, args.interval, args.once) == ("posts", "/shared/posts/checkpoint", 5, False)
    for wrong in (
        ["analyse", "--root", "/r"],
        ["analyse", "--root", "/r", "--servers", "s", "--landed", "/l"],
        ["collect", "--root", "/r", "--servers", "s", "--to", "kept"],
        ["collect", "--root", "/r", "--servers", "s", "--phrases", "/p", "--topic", "posts", "--to", "posts"],
    ):
        with pytest.raises(SystemExit):
            live.parse(wrong)


def test_collector_resumes_without_repeating(spark, small_dir, tmp_path):
    command = ["collect", "--landed", f"{small_dir}/post_messages.parquet", "--phrases", f"{small_dir}/track_phrases.parquet"]
    command += ["--root", str(tmp_path), "--to", "tracked", "--once"]
    want = rows_of(streams.collect_tracked_posts(spark, small_dir))
    for _ in range(2):
        assert live.main(command) == 0
        kept = spark.read.parquet(f"{tmp_path}/kept").select("kafka_partition", "kafka_offset", "value")
        assert_same_rows(rows_of(kept), want)
        assert spark.read.parquet(f"{tmp_path}/topics").count() == len(want)


def test_analytics_writes_history_and_reports(spark, small_dir, tmp_path):
    command = ["analyse", "--landed", f"{small_dir}/post_messages.parquet", "--root", str(tmp_path), "--once"]
    assert live.main(command) == 0
    assert {path.name for path in tmp_path.iterdir()} >= {"history", "reports", "checkpoint"}


def test_both_jobs_report_on_tracked_posts(spark, small_dir, tmp_path):
    posts = expected.keyword_kept(expected.posts(expected.topic(small_dir)), expected.read_rows(small_dir, "track_phrases"))
    want, counts = [], expected.dimension_counts(posts)
    for dimension, report, k in ("lang", "langs", 10), ("hashtags", "hashtags", 20), ("source", "sources", 10):
        order = sorted(counts[dimension].items(), key=lambda item: (-item[1], item[0]))[:k]
        want += [(report, key, None, rank, n) for rank, (key, n) in enumerate(order, 1)]
    leaders = {key: rank for report, key, _, rank, _ in want if report == "hashtags" and rank <= 5}
    series = Counter((e["hashtags"], e["minutes"]) for e in expected.trend_events(posts) if e["hashtags"] in leaders)
    want += [("trend", tag, minutes, leaders[tag], n) for (tag, minutes), n in series.items()]
    assert_same_rows(rows_of(streams.collect_and_report(spark, small_dir)), want)

    spark.read.parquet(f"{small_dir}/post_messages.parquet").limit(0).write.parquet(str(tmp_path / "post_messages.parquet"))
    spark.read.parquet(f"{small_dir}/track_phrases.parquet").write.parquet(str(tmp_path / "track_phrases.parquet"))
    assert streams.collect_and_report(spark, str(tmp_path)).collect() == []
