"""Session helpers: building a session and finding shared working storage.

Jobs that write intermediate or target tables need a folder every executor can reach. On a
cluster that is the folder named by ``spark.checkpoint.dir``; it is read from the session and
never replaced. Only a local-mode session without that setting gets a fresh temporary folder,
which is the same machine's disk for the driver and its executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cirrus") -> SparkSession:
    """A session configured the way the jobs expect: UTC clock, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` of the session.

    In local mode, when unset, a new temporary folder is created and registered as the
    checkpoint directory. On a cluster an unset value is an error, because a machine-local
    folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            configured = current
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="cirrus-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


_made: set[str] = set()


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder for one run's table or checkpoint."""
    path = f"{shared_dir(spark)}/cirrus-work/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def discard(spark: SparkSession, *paths: str) -> None:
    """Deletes working tables that nothing reads any more.

    Only paths handed out by :func:`new_work_path` in this process are accepted.
    """
    for path in paths:
        if path not in _made:
            raise ValueError(f"not a working path of this run: {path}")
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
        _made.discard(path)


def discard_all(spark: SparkSession) -> None:
    """Deletes every working table of this process; call it once the results are stored elsewhere."""
    discard(spark, *list(_made))


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a Parquet table below the shared folder and returns the table.

    Used where a costly intermediate (such as rows parsed out of documents) feeds more than
    one branch of a plan: it is computed once, lineage is cut, and a lost executor re-reads
    the table instead of re-parsing. The folder is scratch space of this run.
    """
    return stage_at(df, new_work_path(df.sparkSession, name))


def stage_at(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`stage_table`, at a path from :func:`new_work_path` that the caller will discard."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_together(*jobs: Callable[[], Any]) -> list:
    """Runs a few jobs that do not depend on each other at the same time, and returns their results in order.

    Small jobs then do not wait for each other, and the last tasks of one leave no executor idle.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [running.result() for running in [pool.submit(inheritable_thread_target(job)) for job in jobs]]
