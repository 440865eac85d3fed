"""Session factory and the shared scratch location.

Results that must survive an executor loss (checkpoints, published tables,
stream checkpoints) live under the folder that the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent, as in local
tests, a private temporary folder is chosen.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: What one task takes of a shuffle, in compressed bytes.  Rows unpack to many times that in sorts and hash
#: tables, so smaller tasks than Spark's 64 MB keep memory bounded and spare spills, however large the tables are.
TASK_BYTES = "16m"


def build_session(app: str = "martworks", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings every job here assumes.

    UTC session time, ANSI arithmetic, adaptive execution with skew-join
    splitting, dynamic partition overwrite and no web UI.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if master and master.startswith("local"):
        settings["spark.driver.memory"] = "12g"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    ensure_checkpoint_dir(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the per-session SQL options the jobs rely on (safe to repeat)."""
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.parquet.inferTimestampNTZ.enabled", "true")
    if spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) in (None, "64MB", f"{64 << 20}b"):
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martworks-ckpt-"))
    return sc.getCheckpointDir()


def scratch_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    base = spark.conf.get("spark.martworks.warehouse.dir", None)
    if not base:
        base = ensure_checkpoint_dir(spark).rstrip("/") + "/martworks"
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}"
