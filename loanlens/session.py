"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "loanlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings these jobs assume.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; the session time zone is UTC because arrival days are UTC dates.
    On a cluster, pass the master through ``spark-submit`` instead.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making it the context's checkpoint dir.

    The cluster names a folder every executor can reach in
    ``spark.checkpoint.dir``; it is used as given. Only a local-mode session
    without that setting gets a fresh temporary folder, because a machine-local
    folder is useless to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="loanlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


# Folders this process wrote with ``materialize``; only these are ever removed.
_MATERIALIZED: list[tuple[SparkSession, str]] = []


def release_materialized() -> None:
    """Remove the intermediate folders this process stored with
    ``materialize``. DataFrames read from them must not be used afterwards.
    Runs automatically when the Python process exits."""
    while _MATERIALIZED:
        spark, path = _MATERIALIZED.pop()
        try:
            jvm = spark.sparkContext._jvm
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
        except Exception:
            continue


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write df once as Parquet under the shared checkpoint folder and return
    the stored copy, cutting the lineage.

    Unlike ``DataFrame.checkpoint``, which computes its input once to count it
    and again to save it, this runs the input a single time; the copy survives
    executor loss because it lives on shared storage.
    """
    path = _new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def side_by_side(*steps: Callable[[], object]) -> list:
    """Run independent steps at the same time and return their results in order.

    Chains of small jobs leave most cores idle; running two or three together
    fills them. Each step must only start Spark jobs and read shared state.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        return [job.result() for job in [pool.submit(inheritable_thread_target(step)) for step in steps]]


def store_table(df: DataFrame, table: str) -> str:
    """Store df like ``materialize``, as the only table of a new data folder,
    and return that folder's path."""
    folder = _new_folder(df.sparkSession, "tables")
    df.write.parquet(f"{folder}/{table}.parquet")
    return folder


def _new_folder(spark: SparkSession, name: str) -> str:
    path = scratch_path(spark, name)
    if not _MATERIALIZED:
        atexit.register(release_materialized)
    _MATERIALIZED.append((spark, path))
    return path
