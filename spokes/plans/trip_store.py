"""Stored trip tables and reports that take in monthly files as they arrive.

A refresh cleans the new files only and keeps, for each file, the counts from
which stations and reports are made. Counts of all files add up to what a full
build finds, so no earlier trip is read again, except those of files that
hold a station whose uuid the new file changed.

A small record names the files taken in and where each current table lies.
It is written last, so readers see the tables of one refresh or of the next,
never a mixture, and a stopped refresh changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators.clean import clean_trips
from spokes.operators.daily import daily_summary_of, merged_weekdays, weekday_metrics
from spokes.operators.monthly import month_counts, monthly_member_stats_of
from spokes.operators.sample import trip_sample
from spokes.operators.stations import attach_station_uuids, build_stations_of, station_id_counts, station_ids_of, station_lookup
from spokes.plans.trip_tables import station_overrides
from spokes.sources.tables import latest_version, new_version_path, write_table
from spokes.sources.trips_csv import read_trips_csv

#: Counts kept for each file.
STATION_IDS, WEEKDAYS, MONTHS = "station_ids", "weekdays", "months"
#: Tables and reports rewritten by every refresh that takes in a file.
STATIONS, DAILY, MONTHLY, SAMPLE = "stations", "daily_summary", "monthly_member_stats", "trip_sample"


@dataclass
class TripFile:
    """A monthly file taken in."""

    stamp: str  #: its size and time of change, which tell a file that was delivered again
    cleaned: str  #: the folder with its cleaned trips and counts
    enriched: str = ""  #: the folder with its enriched trips


@dataclass
class TripStore:
    """What a refresh left under ``root``: the files it holds and the paths of its tables."""

    root: str
    files: dict[str, TripFile] = field(default_factory=dict)
    tables: dict[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> TripStore:
        """The current store under ``root``; empty before the first refresh."""
        path = latest_version(spark, f"{root.rstrip('/')}/record")
        if path is None:
            return cls(root.rstrip("/"))
        record = json.loads(spark.read.text(path).first().value)
        return cls(root.rstrip("/"), {name: TripFile(**f) for name, f in record["files"].items()}, record["tables"])

    def save(self, spark: SparkSession) -> None:
        record = json.dumps({"files": {name: asdict(f) for name, f in self.files.items()}, "tables": self.tables})
        spark.createDataFrame([(record,)], "value string").coalesce(1).write.text(new_version_path(f"{self.root}/record"))

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """The current table ``name``: the stations, a report or the chart sample."""
        return spark.read.parquet(self.tables[name])

    def cleaned(self, spark: SparkSession, names: Iterable[str] | None = None) -> DataFrame:
        """Cleaned trips with their ``source_file``, of all files or of ``names``."""
        return self._of_files(spark, {n: f"{self.files[n].cleaned}/trips" for n in names or self.files})

    def enriched(self, spark: SparkSession) -> DataFrame:
        """Cleaned trips with station uuids and their ``source_file``."""
        return self._of_files(spark, {n: f.enriched for n, f in self.files.items()})

    def counts(self, spark: SparkSession, name: str) -> DataFrame:
        """The counts ``name`` of every file, with its ``source_file``."""
        return self._of_files(spark, {n: f"{f.cleaned}/{name}" for n, f in self.files.items()})

    def _of_files(self, spark: SparkSession, folders: dict[str, str]) -> DataFrame:
        """The rows of monthly files, given the folder that holds each."""
        members: dict[str, list[str]] = {}
        for name, folder in folders.items():
            members.setdefault(folder, []).append(name)
        # a folder may still hold rows of files that were delivered again since
        return reduce(DataFrame.unionByName, [spark.read.parquet(f).where(F.col("source_file").isin(names)) for f, names in members.items()])


def refresh_trip_reports(spark: SparkSession, tables_dir: str, files: str, store: str) -> DataFrame:
    """Takes the new monthly files in the folder ``files`` into the trip tables and reports under ``store``.

    A file is new when it isn't in the store or has changed since; a changed
    file replaces its earlier rows. Station overrides come from
    ``tables_dir``. The cleaned, station and enriched tables, the weekday
    report, the monthly member report and the saved chart sample then equal a
    full build over all files. Without new files nothing is written.

    Returns how the published monthly figures changed, per month and rider
    type of trips with a positive duration: ``rides_before, rides_after,
    mean_seconds_before, mean_seconds_after`` and ``change``, which is
    ``new``, ``revised`` where new files hold trips of the group or did
    before, else ``same``.
    """
    before = TripStore.at(spark, store)
    found = _delivered(spark, files)
    new = sorted(name for name, (_, stamp) in found.items() if name not in before.files or before.files[name].stamp != stamp)
    if not new and not before.files:
        raise FileNotFoundError(f"no trip files in {files}")
    after = before if not new else _taken_in(spark, before, {n: found[n] for n in new}, station_overrides(spark, tables_dir))
    return _changes(before.counts(spark, MONTHS) if before.files else None, after.counts(spark, MONTHS), new)


def _delivered(spark: SparkSession, files: str) -> dict[str, tuple[str, str]]:
    """The path and stamp of each file in the folder, by name; one row a monthly file."""
    listing = spark.read.format("binaryFile").load(files).select(
        F.col("_metadata.file_name").alias("name"), "path", F.concat_ws("/", "length", F.unix_micros("modificationTime")).alias("stamp"))
    return {row.name: (row.path, row.stamp) for row in listing.collect()}


def _taken_in(spark: SparkSession, before: TripStore, new: dict[str, tuple[str, str]], overrides: DataFrame) -> TripStore:
    after = TripStore(before.root, dict(before.files))
    batch = new_version_path(f"{after.root}/cleaned")
    raw = read_trips_csv(spark, [path for path, _ in new.values()])
    trips = write_table(clean_trips(raw, keep=["source_file"]), f"{batch}/trips")
    write_table(station_id_counts(trips, "source_file"), f"{batch}/{STATION_IDS}")
    write_table(weekday_metrics(trips, "source_file"), f"{batch}/{WEEKDAYS}")
    write_table(month_counts(trips, "source_file"), f"{batch}/{MONTHS}")
    after.files |= {name: TripFile(stamp, batch) for name, (_, stamp) in new.items()}

    def written(name: str, table: DataFrame) -> DataFrame:
        after.tables[name] = new_version_path(f"{after.root}/{name}")
        return write_table(table, after.tables[name])

    ids = after.counts(spark, STATION_IDS)
    stations = written(STATIONS, build_stations_of(station_ids_of(ids), overrides))
    stale = set(new) | _with_changed_uuids(spark, before, ids, stations)
    batch = new_version_path(f"{after.root}/enriched")
    write_table(attach_station_uuids(after.cleaned(spark, sorted(stale)), stations), batch)
    for name in stale:
        after.files[name] = TripFile(after.files[name].stamp, after.files[name].cleaned, batch)
    written(DAILY, daily_summary_of(merged_weekdays(after.counts(spark, WEEKDAYS))))
    written(MONTHLY, monthly_member_stats_of(after.counts(spark, MONTHS), stations))
    written(SAMPLE, trip_sample(after.enriched(spark)))
    after.save(spark)
    return after


def _with_changed_uuids(spark: SparkSession, before: TripStore, ids: DataFrame, stations: DataFrame) -> set[str]:
    """The files that hold a station name whose uuid is another than before."""
    if not before.files:
        return set()
    old = station_lookup(before.table(spark, STATIONS)).withColumnRenamed("uuid", "old")
    changed = station_lookup(stations).join(old, "station_name", "full").where(~F.col("uuid").eqNullSafe(F.col("old")))
    return {row.source_file for row in ids.join(changed, "station_name", "left_semi").select("source_file").distinct().collect()}


def _changes(before: DataFrame | None, after: DataFrame, new: list[str]) -> DataFrame:
    """Monthly figures of two sets of counts side by side."""
    is_new = F.col("source_file").isin(new)
    rows = after.withColumn("old", F.lit(False)).withColumn("touched", is_new)
    if before is not None:
        rows = rows.unionByName(before.withColumn("old", F.lit(True)).withColumn("touched", is_new))

    def figures(side: str, old: bool) -> list:
        chosen = F.col("old") == old
        rides = F.coalesce(F.sum(F.when(chosen, F.col("rides"))), F.lit(0))
        return [rides.alias(f"rides_{side}"), (F.sum(F.when(chosen, F.col("sum_seconds"))) / F.sum(F.when(chosen, F.col("n_seconds")))).alias(f"mean_seconds_{side}")]

    sides = rows.groupBy("year_month", "member_type").agg(*figures("before", True), *figures("after", False), F.max("touched").alias("touched"))
    return sides.select(
        "year_month", "member_type", "rides_before", "rides_after", "mean_seconds_before", "mean_seconds_after",
        F.when(F.col("rides_before") == 0, "new").when(F.col("touched"), "revised").otherwise("same").alias("change"))
