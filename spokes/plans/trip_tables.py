"""Trip table jobs: raw trips to cleaned trips, stations and enriched trips.

Each function takes the session and the folder holding the Parquet tables
(``rides``, ``station_overrides``). Jobs that the data team runs to build
tables write each stage to its own path and return a scan of what they
wrote; the read-only views recompute from the raw table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from spokes.operators.clean import CLEAN_COLUMNS, clean_trips
from spokes.operators.stations import attach_station_uuids, build_stations
from spokes.session import checkpoint_root, work_dir
from spokes.sources.tables import read_latest, read_table, write_table, write_version
from spokes.sources.trips_csv import read_trips_csv


def load_trip_files(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    """Loads monthly CSV trip files (a folder or glob) into the raw trip table at ``out_dir``.

    The load fails as a whole on a null ride id or an unparsable value.
    Returns a scan of the written table.
    """
    return write_table(read_trips_csv(spark, files), out_dir)


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rides")


def station_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_overrides")


def cleaned_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips computed from ``rides`` (not written)."""
    return clean_trips(raw_trips(spark, tables_dir))


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station dimension computed from ``rides`` and ``station_overrides`` (not written)."""
    return build_stations(cleaned_trips(spark, tables_dir), station_overrides(spark, tables_dir))


def enriched_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips with station uuids, computed from the tables (not written)."""
    cleaned = cleaned_trips(spark, tables_dir)
    return attach_station_uuids(cleaned, build_stations(cleaned, station_overrides(spark, tables_dir)))


def write_cleaned_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the cleaned trip table and returns a scan of it."""
    return write_table(cleaned_trips(spark, tables_dir), out_dir or work_dir(spark, "cleaned_trips"))


def write_stations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the station table and returns a scan of it."""
    return write_table(stations(spark, tables_dir), out_dir or work_dir(spark, "stations"))


def write_enriched_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the enriched trip table at its own path and returns a scan of it."""
    return write_table(enriched_trips(spark, tables_dir), out_dir or work_dir(spark, "enriched_trips"))


def default_tables_root(spark: SparkSession, tables_dir: str) -> str:
    """A stable folder for the trip tables built from ``tables_dir``, where reruns add newer versions."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/spokes/trip_tables/{key}"


def build_trip_tables_from(raw: DataFrame, overrides: DataFrame | None, root: str) -> DataFrame:
    """Runs clean, stations and enrichment in order, each stage at its own path under ``root``.

    Every run writes a new version of ``root/cleaned``, ``root/stations``
    and ``root/enriched`` (see :func:`stage_table`), which replaces the
    earlier output for readers; each stage reads only the finished version
    its predecessor just wrote, never the table it replaces. A run stopped
    part-way leaves unfinished versions that are never read, and a rerun
    yields the same rows. Returns a scan of the enriched table.
    """
    cleaned = write_version(clean_trips(raw), f"{root}/cleaned").select(*CLEAN_COLUMNS)
    station_table = write_version(build_stations(cleaned, overrides), f"{root}/stations")
    return write_version(attach_station_uuids(cleaned, station_table), f"{root}/enriched")


def stage_table(spark: SparkSession, root: str, stage: str) -> DataFrame:
    """The current ``cleaned``, ``stations`` or ``enriched`` table built under ``root``."""
    return read_latest(spark, f"{root}/{stage}")


def build_trip_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The table-building job over ``rides`` and ``station_overrides``."""
    return build_trip_tables_from(raw_trips(spark, tables_dir), station_overrides(spark, tables_dir),
                                  root or default_tables_root(spark, tables_dir))
