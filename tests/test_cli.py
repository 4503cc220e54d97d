"""The command-line entry point runs a job by name and writes its result."""

from __future__ import annotations

from compare import assert_same_rows, rows_of

from chirpstream.__main__ import main
from chirpstream.plans import history


def test_job_result_written_as_parquet(spark, small_dir, tmp_path):
    out = str(tmp_path / "top_langs")
    assert main(["top_langs", small_dir, "--output", out]) == 0
    assert_same_rows(rows_of(spark.read.parquet(out)), rows_of(history.top_langs(spark, small_dir)))
