"""Taking in monthly files one after the other gives what a full build gives."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokes.operators.daily import daily_summary
from spokes.operators.monthly import monthly_member_stats
from spokes.operators.stations import attach_station_uuids, build_stations
from spokes.plans.trip_store import TripStore, refresh_trip_reports
from spokes.sources.tables import read_table
from spokes.sources.trips_csv import read_trips_csv
from spokes.operators.clean import clean_trips
from tests.conftest import assert_same_rows, spark_rows

HEADER = "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual"


def trip(i: int, start: str, seconds: int, names: tuple[str, str], rider: str = "member") -> str:
    day, minute = start.split(" ")
    end = f"{day} {minute[:6]}{seconds:02d}"
    return f"{i:016x},classic_bike,{start},{end},{names[0]},{names[0][:1]}1,{names[1]},{names[1][:1]}1,41.9,-87.6,41.8,-87.7,{rider}"


def deliver(folder: Path, name: str, rows: list[str]) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join([HEADER, *rows]) + "\n")


@pytest.fixture
def tables(spark, tmp_path) -> str:
    spark.createDataFrame([("Ash", "A9", None)], "station_name string, start_ids string, end_ids string").write.parquet(str(tmp_path / "station_overrides.parquet"))
    return str(tmp_path)


def assert_equals_full_build(spark, tables: str, files: Path, store: TripStore) -> None:
    cleaned = clean_trips(read_trips_csv(spark, str(files)), keep=["source_file"])
    stations = build_stations(cleaned, read_table(spark, tables, "station_overrides"))
    enriched = attach_station_uuids(cleaned, stations)
    assert_same_rows(spark_rows(store.cleaned(spark)), spark_rows(cleaned))
    assert_same_rows(spark_rows(store.table(spark, "stations")), spark_rows(stations))
    assert_same_rows(spark_rows(store.enriched(spark)), spark_rows(enriched))
    assert_same_rows(spark_rows(store.table(spark, "daily_summary")), spark_rows(daily_summary(cleaned)))
    assert_same_rows(spark_rows(store.table(spark, "monthly_member_stats")), spark_rows(monthly_member_stats(enriched)))


def test_each_refresh_equals_a_full_build(spark, tables, tmp_path):
    files, store = tmp_path / "files", str(tmp_path / "store")
    deliver(files, "202401-tripdata.csv", [trip(1, "2024-01-05 10:00:00", 30, ("Ash", "Elm")), trip(2, "2024-01-06 10:00:00", 0, ("Ash", "Fir"))])
    deliver(files, "202402-tripdata.csv", [trip(3, "2024-02-05 10:00:00", 20, ("Ash", "Ash"), "casual")])
    first = refresh_trip_reports(spark, tables, str(files), store)
    assert {tuple(r) for r in first.collect()} == {("2024-01", "member", 0, 1, None, 30.0, "new"), ("2024-02", "casual", 0, 1, None, 20.0, "new")}
    assert_equals_full_build(spark, tables, files, TripStore.at(spark, store))

    # Elm was only an end so far, so its first start gives earlier trips a uuid; one trip is late
    deliver(files, "202403-tripdata.csv", [trip(4, "2024-01-31 10:00:00", 50, ("Elm", "Ash")), trip(5, "2024-03-01 10:00:00", 9, ("Elm", "Oak"))])
    second = refresh_trip_reports(spark, tables, str(files), store)
    assert {tuple(r) for r in second.collect()} == {
        ("2024-01", "member", 1, 2, 30.0, 40.0, "revised"), ("2024-02", "casual", 1, 1, 20.0, 20.0, "same"), ("2024-03", "member", 0, 1, None, 9.0, "new")}
    now = TripStore.at(spark, store)
    assert now.enriched(spark).where("end_station_name = 'Elm' and end_station_uuid is null").count() == 0
    assert now.files["202402-tripdata.csv"].enriched != now.files["202401-tripdata.csv"].enriched  # not rewritten: it has no Elm
    assert_equals_full_build(spark, tables, files, now)

    again = refresh_trip_reports(spark, tables, str(files), store)
    assert {r.change for r in again.collect()} == {"same"} and TripStore.at(spark, store) == now


def test_a_file_delivered_again_replaces_its_rows(spark, tables, tmp_path):
    files, store = tmp_path / "files", str(tmp_path / "store")
    deliver(files, "202401-tripdata.csv", [trip(1, "2024-01-05 10:00:00", 30, ("Ash", "Elm"))])
    deliver(files, "202402-tripdata.csv", [])
    refresh_trip_reports(spark, tables, str(files), store)
    deliver(files, "202401-tripdata.csv", [trip(1, "2024-01-05 10:00:00", 40, ("Ash", "Elm")), trip(2, "2024-01-06 10:00:00", 20, ("Bay", "Elm"))])
    changes = refresh_trip_reports(spark, tables, str(files), store)
    assert [tuple(r) for r in changes.collect()] == [("2024-01", "member", 1, 2, 30.0, 30.0, "revised")]
    assert_equals_full_build(spark, tables, files, TripStore.at(spark, store))


def test_a_stopped_refresh_changes_nothing(spark, tables, tmp_path, monkeypatch):
    files, store = tmp_path / "files", str(tmp_path / "store")
    deliver(files, "202401-tripdata.csv", [trip(1, "2024-01-05 10:00:00", 30, ("Ash", "Elm"))])
    refresh_trip_reports(spark, tables, str(files), store)
    before = TripStore.at(spark, store)
    deliver(files, "202402-tripdata.csv", [trip(2, "2024-02-05 10:00:00", 30, ("Ash", "Elm"))])
    with monkeypatch.context() as broken:
        broken.setattr("spokes.plans.trip_store.daily_summary_of", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_trip_reports(spark, tables, str(files), store)
    assert TripStore.at(spark, store) == before
    assert refresh_trip_reports(spark, tables, str(files), store).where(F.col("change") == "new").count() == 1
    assert_equals_full_build(spark, tables, files, TripStore.at(spark, store))
