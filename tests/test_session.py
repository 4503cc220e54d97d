"""Session settings the jobs apply, and the ones they leave to the caller."""

from __future__ import annotations

from chirpstream.session import apply_job_conf, new_run_dir, shared_dir


def test_job_settings(spark):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    apply_job_conf(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before


def test_run_folders_live_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    assert spark.sparkContext.getCheckpointDir()
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first.startswith(base) and second.startswith(base) and first != second
