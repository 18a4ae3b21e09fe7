"""Session helpers: settings the jobs rely on and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job expects. AQE re-plans joins and coalesces partitions from runtime
# statistics, and the session zone is UTC so epoch arithmetic never shifts by a zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the settings above (UI off)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and state that jobs write.

    It is the cluster's ``spark.checkpoint.dir``. On a cluster a session without that
    setting is a configuration error; only a single-machine (``local``) session gets a
    fresh temporary folder, which is then also its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job under the shared work root."""
    return f"{work_root(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def run_together(spark: SparkSession, steps: list[Callable[[], Any]]) -> list[Any]:
    """Runs the steps' Spark jobs at the same time and returns their results.

    The jobs belong to the caller's job group, so stopping a stream cancels those that its
    micro-batch started. It returns or raises only after every step has ended: no write of a
    failed or cancelled batch is left running beside the batch's next attempt.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        # each step gets its own copy of the caller's settings
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [r.result() for r in running]
