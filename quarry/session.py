"""Session helpers: table loading and scratch folders.

Jobs that write intermediate or staged files put them under the session's
checkpoint folder (``spark.checkpoint.dir``), which on a cluster names shared
storage every executor can reach. A local session without that setting gets
a fresh folder of its own; a cluster session without it is refused rather
than silently writing to one machine's disk.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet file or folder holding table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; the schema comes from the file footers."""
    return spark.read.parquet(table_path(base_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Local sessions without the setting get a new folder that is also set as the
    checkpoint folder, so ``DataFrame.checkpoint`` works too.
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
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="quarry-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root, unique to this call."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/quarry-{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        local = path[len("file:"):]
        os.makedirs(local, exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def started_jobs(spark: SparkSession, action: Callable[[], Result]) -> tuple[Result, int]:
    """Run ``action`` and count the Spark jobs it starts on this thread."""
    sc = spark.sparkContext
    tracker, own, after = sc.statusTracker(), f"counted-{uuid.uuid4().hex}", f"after-{uuid.uuid4().hex}"
    before = [sc.getLocalProperty(f"spark.{name}") for name in ("jobGroup.id", "job.description")]
    try:
        sc.setJobGroup(own, "counted jobs")
        result = action()
        # the tracker hears of jobs in order but a little late: once it knows a later job, it knows them all
        sc.setJobGroup(after, "end of the count")
        spark.range(1).collect()
        while not tracker.getJobIdsForGroup(after):
            time.sleep(0.01)
    finally:
        for name, value in zip(("jobGroup.id", "job.description"), before):
            sc.setLocalProperty(f"spark.{name}", value)
    return result, len(tracker.getJobIdsForGroup(own))


def local_session(app_name: str = "quarry", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs; cluster jobs bring their own session."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
