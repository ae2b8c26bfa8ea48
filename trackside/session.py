"""Spark session defaults and the shared work folder.

Intermediate and published tables go under the folder the cluster names in
``spark.checkpoint.dir`` (read from the running session).  A job never picks
a machine-local folder on its own; only callers that own the session, such
as tests or a local run, set one when it is unset.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def get_session(app: str = "trackside", master: str | None = None, **conf: str) -> SparkSession:
    """Session with adaptive execution, skew-join splitting and UTC time."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when the session has none."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def store_dir(spark: SparkSession, name: str, tables_dir: str) -> str | None:
    """The folder that keeps ``name`` for the tables in ``tables_dir``, the same in every session.

    It lies in the folder that ``spark.checkpoint.dir`` names; None when the
    session has none.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base is None and (own := spark.sparkContext.getCheckpointDir()):
        base = own.rstrip("/").rpartition("/")[0]  # each session's own folder lies in the named one
    if base is None:
        return None
    return f"{base.rstrip('/')}/{name}-{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"


def new_run_dir(spark: SparkSession, name: str) -> str | None:
    """A fresh sub-folder of the shared folder for one run of ``name``."""
    base = shared_dir(spark)
    if base is None:
        return None
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
