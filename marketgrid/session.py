"""Session settings the jobs rely on, and per-run folders on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for a session created by this package (an existing session is used as it is).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "marketgrid",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for intermediate results: ``spark.checkpoint.dir``, or, where that is
    unset, a folder ``checkpoints`` in the session's warehouse.

    The rule is the same on every master. Both settings must name storage that all
    executors share.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run's stored tables, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/marketgrid-runs/{name}-{uuid.uuid4().hex}"
