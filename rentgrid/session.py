"""Spark session settings for the lease analytics jobs.

Every report is a lazy DataFrame; the settings here decide how Spark runs it:
UTC session time (dates and timestamps are UTC in the sources), adaptive query
execution so that join strategies are picked from measured sizes (a side is
broadcast only when its runtime size is under the threshold, otherwise a
sort-merge join with skew splitting is used), and no web UI.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Sides measured below this size at runtime are broadcast by adaptive execution;
# larger sides fall back to a shuffled join.  The limit is a checked bound, not a hint.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(BROADCAST_LIMIT_BYTES),
    "spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_LIMIT_BYTES),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rentgrid",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the reports rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if not key.startswith("spark.ui") and not key.startswith("spark.driver"):
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
    return spark


def checkpoint_location(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is `spark.checkpoint.dir`, which must name shared storage.
    When it is unset in a local session, as in tests, a fresh local folder is made
    and recorded in the session so later calls agree.  On a cluster executors
    would each write to their own disk, so an unset folder is an error there.
    """
    location = (spark.conf.get("spark.checkpoint.dir", None)
                or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
                or spark.sparkContext.getCheckpointDir())
    if not location:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        location = tempfile.mkdtemp(prefix="rentgrid-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", location)
    spark.sparkContext.setCheckpointDir(location)
    return location


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for a job's own tables."""
    return os.path.join(checkpoint_location(spark), name)


# Target bytes of input per shuffle partition when sizing a run from its input.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def input_bytes(spark: SparkSession, location: str) -> int:
    """Total size of the files under `location`, from the file system's summary (no data read)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def partitions_for(total_bytes: int, cores: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Shuffle partitions for a run: enough for ~target_bytes each, never fewer than the cores."""
    return max(cores, -(-total_bytes // target_bytes))


def configure_for_input(spark: SparkSession, location: str, cores: int | None = None) -> int:
    """Size `spark.sql.shuffle.partitions` from the input under `location`.

    Adaptive execution then coalesces small partitions and splits skewed ones,
    so the initial count only has to be large enough for the biggest shuffle.
    """
    cores = cores or spark.sparkContext.defaultParallelism
    n = partitions_for(input_bytes(spark, location), cores)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    return n
