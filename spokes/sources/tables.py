"""Named Parquet tables in a folder, and stage tables written between jobs.

Writes never delete anything. A table is written once, to a path that must
not exist yet; a table that is rebuilt again and again (a job stage, a saved
result) is written as a new version folder ``v=<UTC time>-<id>`` under its
root, and readers take the newest version whose write finished (it holds
Spark's ``_SUCCESS`` marker). A stopped write leaves a version without the
marker, which is never read; old versions are left for storage retention to
expire.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.session import shuffles_freed
from spokes.sources.paths import is_complete

VERSION_PREFIX = "v="


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as Parquet at the new path ``path`` and returns a scan of it.

    The write fails if ``path`` already exists. Later stages read the
    written table, which cuts the lineage and lets a rerun start from
    finished stages.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_freed(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_version_path(root: str) -> str:
    """A fresh version folder under ``root``; later calls sort after earlier ones."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders under ``root`` whose write finished, oldest first.

    Spark's listing hides ``_SUCCESS``, so the folders are found from their
    data files and each one's marker is then checked by its full path.
    """
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(f"{root.rstrip('/')}/{VERSION_PREFIX}*").select("path"))
        folders = files.select(F.regexp_extract("path", r"^(.*/v=[^/]+)/", 1).alias("folder")).distinct().collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted(row.folder for row in folders if row.folder and is_complete(spark, row.folder))


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest finished version folder under ``root``, or ``None``."""
    versions = complete_versions(spark, root)
    return versions[-1] if versions else None


def write_version(df: DataFrame, root: str) -> DataFrame:
    """Writes ``df`` as a new version of the table at ``root`` and returns a scan of it."""
    return write_table(df, new_version_path(root))


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest finished version of the table at ``root``."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no finished version under {root}")
    return spark.read.parquet(path)
