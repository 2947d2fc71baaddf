"""Spark session settings and the shared work folder of the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; AQE re-plans joins and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "reelhouse",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``extra`` overrides them."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects with a repeated key parse (the last value counts), as other JSON readers do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh local
    folder is made and registered; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for the job's output")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` once as a table in a new shared work folder and read it back.

    This cuts the lineage like ``checkpoint()``, but computes the input only
    once (an eager checkpoint counts the rows and then recomputes them to
    write), and the table survives the loss of any executor.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
