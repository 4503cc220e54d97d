"""Ready-made jobs: each takes ``(spark, tables_dir, **params)``."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chirpstream.session import apply_job_conf, shared_dir


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Apply the library's session settings (UTC, AQE) before building a job.

    The context's checkpoint folder is also made sure of, so lineage cuts
    land in the shared folder the session names.
    """

    @functools.wraps(fn)
    def run(spark: SparkSession, tables_dir: str, *args, **kwargs) -> DataFrame:
        apply_job_conf(spark)
        shared_dir(spark)
        return fn(spark, tables_dir, *args, **kwargs)

    return run
