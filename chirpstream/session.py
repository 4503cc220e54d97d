"""Session construction and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all time arithmetic, adaptive query
# execution for partition coalescing and skewed joins, and last-wins
# duplicate keys when decoding JSON.  Writes that replace a micro-batch's
# partitions ask for dynamic partition overwrite themselves, so the
# session's own overwrite behaviour is left as it is.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # JSON objects may repeat a key; the last occurrence wins, as in most
    # JSON readers, instead of the message being rejected.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "chirpstream",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults applied.

    ``master`` is left to ``spark-submit`` when it is None.  Extra ``conf``
    entries override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.ui."):
            continue
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for checkpoints and run outputs.

    Jobs keep checkpoints, history tables and lineage cuts under the folder
    named by ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``),
    which a cluster points at shared storage.  A local session that names none
    uses a folder inside its warehouse (``spark.sql.warehouse.dir``); on a
    cluster that could be one machine's disk, so there it is an error.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors reach")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = f"{warehouse.rstrip('/')}/_chirpstream_checkpoints"
    if not sc.getCheckpointDir():
        # Dataset.checkpoint() writes under the context's folder.
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
