"""Session settings and the shared work folder of the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE coalesces small shuffle partitions, splits skewed
# join partitions and turns joins into broadcasts only when a side's runtime size is
# under the broadcast threshold.
JOB_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce small shuffle partitions up to the advisory size instead of keeping one
    # per core, so small stages run as few tasks.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # CP850 is a legacy Java charset; the CSV reader and writer need it enabled.
    "spark.sql.legacy.javaCharsets": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    A local-mode session runs every task on this machine, so when it names no folder a
    fresh temporary one is set; any other session must name one.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if spark.sparkContext.master.startswith("local"):
        ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="custlens-"))
        return spark.conf.get("spark.checkpoint.dir")
    raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "custlens", *parts, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps share
    the rows instead of computing them again and survive the loss of an executor."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> None:
    """Set ``default`` as the checkpoint folder only when the session names none."""
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(default)
        spark.conf.set("spark.checkpoint.dir", default)
