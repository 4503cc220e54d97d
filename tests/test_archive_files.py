"""Reading collector archive files: line numbers across input splits."""

from __future__ import annotations

from compare import assert_same_rows, rows_of


def test_replay_stream_picks_up_new_files(spark, tmp_path):
    """A running replay takes a file added after it started; every line once."""
    from chirpstream.streaming.replay import read_replayed, replay_archive_files

    root = tmp_path / "archive"
    (root / "collector-00").mkdir(parents=True)
    # Made-up archive lines.
    first = ['{"id":1}', "", '{"id":2}\r']
    second = ['{"limit":{"track":1}}', '{"id":3}', '{"id":4,"te']
    (root / "collector-00" / "posts-2026-02-23.jsonl").write_bytes("\n".join(first).encode() + b"\n")
    out, checkpoint = str(tmp_path / "lines"), str(tmp_path / "checkpoint")
    query = replay_archive_files(spark, str(root), out, checkpoint).trigger(processingTime="1 second").start()
    try:
        query.processAllAvailable()
        (root / "collector-00" / "posts-2026-02-24.jsonl").write_bytes("\n".join(second).encode() + b"\n")
        query.processAllAvailable()
    finally:
        query.stop()
    want = [("collector-00/posts-2026-02-23.jsonl", i + 1, v) for i, v in enumerate(first)]
    want += [("collector-00/posts-2026-02-24.jsonl", i + 1, v) for i, v in enumerate(second)]
    assert_same_rows(rows_of(read_replayed(spark, out)), want)


def test_replay_takes_files_in_name_order_and_resumes(spark, tmp_path):
    """Files written in another order than their names; one collector's next file comes last."""
    from chirpstream.streaming.replay import LINES_SCHEMA, replay_archive_files

    root, out, checkpoint = tmp_path / "archive", str(tmp_path / "lines"), str(tmp_path / "checkpoint")

    def write(name: str) -> None:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(f"{name}\n\n")

    def run() -> None:
        query = replay_archive_files(spark, str(root), out, checkpoint, 2).trigger(processingTime="0 seconds").start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    names = ["collector-00/posts-2026-02-23.jsonl", "collector-00/posts-2026-02-24.jsonl", "collector-01/posts-[1] +.jsonl"]
    for name in reversed(names):
        write(name)
    (root / "notes.txt").write_text("no archive file")
    run()
    later = ["collector-00/posts-2026-02-25.jsonl", "collector-01/posts-a.jsonl", "collector-02/posts-2026-02-20.jsonl"]
    for name in reversed(later):
        write(name)
    run()
    run()
    rows = spark.read.schema(LINES_SCHEMA).parquet(out).orderBy("batch_id", "file_name", "line_no").collect()
    assert [(r["file_name"], r["line_no"], r["line"]) for r in rows] == [row for n in names + later for row in ((n, 1, n), (n, 2, ""))]
    batches = [rows[i]["batch_id"] for i in range(0, len(rows), 2)]
    assert batches == [0, 0, 1, 2, 2, 3]
