"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins at runtime
# (broadcasting only sides measured under the threshold, splitting skewed
# partitions) and local wall-time timestamps stay unshifted.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "linescope", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect. Without
    ``shuffle_partitions``, a local session gets 8 and a cluster keeps its own setting."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions or master.startswith("local"):
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or 8)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# The most that one task reads of files and of a shuffle, compressed, and the size from which the
# rows of one join key are split. Rows take many times that in memory while they are sorted or grouped.
TASK_INPUT = {"spark.sql.files.maxPartitionBytes": 16 << 20, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 << 20}


# Adaptive execution merges the partitions of a shuffle but never adds any, so it begins with many.
FIRST_PARTITIONS = 400


def bound_tasks(spark: SparkSession) -> None:
    """Let larger tables be read by more tasks rather than by larger ones. Spark's own
    default sizes are lowered; sizes that were set otherwise stay."""
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if spark.conf.get(first, str(FIRST_PARTITIONS)) == str(FIRST_PARTITIONS):
        spark.conf.set(first, str(max(FIRST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    for (key, size), default in zip(TASK_INPUT.items(), (128 << 20, 64 << 20, 256 << 20)):
        if spark.conf.get(key).lower() in (f"{default}b", str(default), f"{default >> 20}mb", f"{default >> 20}m"):
            spark.conf.set(key, f"{size}b")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh folder of its own; on a cluster the setting must name
    a shared file system, so a missing one is an error.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        path = tempfile.mkdtemp(prefix="linescope-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and continue from
    that copy, so later stages scan it instead of re-deriving it; lost
    executors cannot force a recomputation of the stages before it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` into a new folder of the shared work folder and go on from
    the written table. What follows never repeats the work before it, and a
    lost executor costs only its running tasks."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
