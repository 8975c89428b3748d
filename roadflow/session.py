"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "roadflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Session with adaptive execution on, the UI off and UTC as session zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def show_package(spark: SparkSession) -> None:
    """Lets Python workers import this package from where the driver did, also if that is not on their path."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, (known, root)))


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Uses the SparkContext checkpoint directory or ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a fresh folder of its own,
    which is then registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    own = tempfile.mkdtemp(prefix="roadflow-")
    sc.setCheckpointDir(own)
    return sc.getCheckpointDir() or own


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    root = shared_root(spark)
    path = root.rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        local = path[len("file:"):] if path.startswith("file:") else path
        os.makedirs(local, exist_ok=True)
    return path


def stage(df, name: str):
    """Writes ``df`` as Parquet in a new job folder and returns the stored table.

    Used between steps so later joins read a stored table with an honest size
    estimate instead of re-planning and recomputing the whole lineage.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Rows that one task gets from ``spread``, about.
TASK_ROWS = 100_000


def spread(rows, keys: list[str], size: int):
    """``rows`` dealt by ``keys`` to so many tasks that none gets much more than its share of ``size`` rows.

    Adaptive execution merges small partitions into about one a core, so a task's sort would grow with the table. A set
    number of partitions is not merged.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_ROWS))
    return rows.repartition(tasks, *keys)


def side_by_side(spark: SparkSession, *jobs):
    """The results of independent ``jobs``, functions without arguments that run at the same time.

    Jobs of many small steps leave most cores idle when they run one after the other.
    """
    shared_root(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [job.result() for job in running]
