"""Session settings and the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of the library relies on: UTC session time, ANSI
# arithmetic (overflow is an error, never a wrap) and adaptive execution,
# which coalesces small shuffle partitions and turns joins with a measured
# small side into broadcast joins at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "meterstream", master: str | None = None, **conf: str) -> SparkSession:
    """Create or fetch a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, as named by spark.checkpoint.dir.

    Streaming checkpoints and written intermediate tables must live where
    every executor and a restarted driver can read them, so the folder comes
    from the session and never from a machine-local default.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints "
            "(spark.sparkContext.setCheckpointDir or the spark.checkpoint.dir setting)"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/meterstream/{job}/{uuid.uuid4().hex}"
