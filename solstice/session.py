"""Spark session settings the jobs rely on.

All timestamps are stored and compared in UTC, so the session zone is pinned. AQE stays on so that
joins whose inputs turn out small at runtime become broadcasts, skewed shuffle partitions are split
and small partitions coalesced.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

JIT_ALL_METHODS = "-XX:-DontCompileHugeMethods"
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# The physics projections generate methods beyond the JVM's default JIT size limit; letting the JIT
# compile them makes the per-row work several times faster. A JVM option, so it is set at launch.
JVM_OPTIONS = JIT_ALL_METHODS


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "solstice") -> SparkSession:
    """A session with the settings above; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.driver.extraJavaOptions", JVM_OPTIONS)
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    builder = builder.config("spark.executor.extraJavaOptions", JVM_OPTIONS)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session (leaves static ones alone)."""
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names a shared folder and is used as is. Only when it is unset, as in
    local tests, a fresh scratch folder is made for this session; any other master needs the setting.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = tempfile.mkdtemp(prefix="solstice-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path
