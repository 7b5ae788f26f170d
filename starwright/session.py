"""Spark session settings the jobs rely on, and access to the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

#: Settings every job expects: UTC timestamps, adaptive execution with skew handling.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "starwright",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings; intended for local runs and tests."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the SparkContext).  Only
    a local-mode session with neither gets a fresh folder of its own, since there every task runs
    on this machine; a cluster session without the setting is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="starwright-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared checkpoint folder and read it back.

    Used for derived tables (dimensions, key offsets) that are both size-checked and joined: the
    work behind them runs once, the lineage is cut, and the written table survives executor loss.
    (A reliable RDD checkpoint would compute the plan a second time to write it.)
    """
    import uuid

    path = scratch_path(df.sparkSession, f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for job-owned intermediate tables."""
    return os.path.join(checkpoint_dir(spark), name)


def lasting_path(spark: SparkSession, name: str) -> str:
    """A path that later sessions find again, directly under the folder that ``spark.checkpoint.dir`` names.

    Spark gives each session a folder of its own for checkpoints; a session without the setting has
    only that one, and what it publishes there is lost to the next.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return os.path.join(configured, name) if configured else scratch_path(spark, name)


def run_concurrently(tasks: dict, workers: int = 4) -> dict:
    """Run independent zero-argument callables that each submit Spark jobs, from several threads.

    A session accepts jobs from many threads at once, so small independent jobs (dimension
    builds, table writes) overlap instead of queueing one behind another.  Returns each result
    by name and re-raises the first failure.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
