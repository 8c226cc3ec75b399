"""Spark session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC times, adaptive execution (runtime coalescing,
# skew-join splitting and broadcast conversion by measured size), Arrow, and the
# RocksDB state store, which keeps per-key stream state (one row per attempt or
# per attempt and question) off the JVM heap with incremental checkpoints.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "quizlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with :data:`DEFAULT_CONF`. On a cluster pass no master."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in DEFAULT_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, state tables and published tables all live below it,
    so they survive the loss of any executor. Only a local-mode session without
    the setting gets a fresh temporary folder, which is then recorded in the
    session so later calls agree.
    """
    conf = spark.sparkContext.getConf()
    d = conf.get("spark.checkpoint.dir", None) or spark.conf.get("quizlake.shared.dir", None)
    if d:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(f"{d.rstrip('/')}/rdd-checkpoints")
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    d = tempfile.mkdtemp(prefix="quizlake-")
    spark.conf.set("quizlake.shared.dir", d)
    spark.sparkContext.setCheckpointDir(os.path.join(d, "rdd-checkpoints"))
    return d


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder below :func:`shared_dir` that no earlier run has used."""
    return f"{shared_dir(spark)}/quizlake/{job}/run-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for a job over one source, reused across runs so a
    restarted stream finds its checkpoint."""
    import hashlib

    h = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/quizlake/{job}/src-{h}"
