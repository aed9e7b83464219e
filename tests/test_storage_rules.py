"""Writers never overwrite, and shared folders come from the session's settings."""

from __future__ import annotations

import os
import tempfile

import pytest

from spokes.session import checkpoint_root
from spokes.sources import export_csv, export_json, write_table, write_version
from spokes.sources.tables import complete_versions


def test_writers_refuse_an_existing_path(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="storage-"), "t")
    df = spark.range(3)
    write_table(df, path)
    for write in (write_table, export_csv, export_json):
        with pytest.raises(Exception, match="(?i)already exists"):
            write(df, path)
    assert spark.read.parquet(path).count() == 3


def test_versions_accumulate_without_touching_earlier_ones(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="storage-"), "stage")
    first = write_version(spark.range(2), root)
    write_version(spark.range(5), root)
    versions = complete_versions(spark, root)
    assert len(versions) == 2
    assert spark.read.parquet(versions[0]).count() == 2 == first.count()
    assert spark.read.parquet(versions[-1]).count() == 5


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    master = "spark://cluster:7077"

    def getCheckpointDir(self):
        return None


class _ClusterSession:
    """Stands in for a cluster session that names no checkpoint folder."""

    conf = _Conf()
    sparkContext = _Context()


def test_cluster_session_without_checkpoint_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_ClusterSession())


def test_checkpoint_folder_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
