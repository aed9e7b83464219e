"""Session construction and shared work locations.

Jobs that write stage tables, caches or checkpoints put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. That setting is read
from the session; a private folder is only created when it is unset (local
runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings that suit these jobs at any scale: adaptive execution re-plans
#: joins and shuffle sizes at runtime and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Starting points for very large inputs on a cluster: shuffles start wide and
#: adaptive execution coalesces them to ~256 MB partitions; scans split files
#: into 256 MB pieces.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
}


def build_session(app_name: str = "spokes", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stage tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the cluster sets it, else the
    context's checkpoint folder. Only a local session with neither gets a
    private folder; on a cluster that would be a machine-local folder the
    executors cannot share, so it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage that every executor can reach")
        root = tempfile.mkdtemp(prefix="spokes-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of a query when the query ends.

    Else they stay on the executors' disks until the driver collects garbage.
    Use it where a result is saved, so that nothing needs its shuffles again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the checkpoint folder, with its lineage cut."""
    checkpoint_root(df.sparkSession)
    with shuffles_freed(df.sparkSession):
        return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/spokes/{job}/{uuid.uuid4().hex}"


def cache_dir(spark: SparkSession, key: str) -> str:
    """A stable folder for results that later runs may reuse."""
    return f"{checkpoint_root(spark)}/spokes/cache/{key}"
