"""Readers and writers: round trips with awkward text, and loads that must fail."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.plans.audit_reports import REPORT_SCHEMA, write_report_csv
from spokes.plans.exports import monthly_stats_export
from spokes.sources import (
    cached_result,
    complete_versions,
    export_csv,
    export_json,
    read_csv_export,
    read_items,
    read_json_export,
    read_trips_csv,
    read_users,
    read_vaults,
)
from spokes.sources.trips_csv import files_with_quoted_breaks
from tests.conftest import data_dir

HEADER = ("ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,"
          "end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual")


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="spokes-test-")


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_trip_files_keep_text_verbatim_and_name_the_file(spark):
    folder = _scratch()
    # Made-up trips with quoting, padding, accents and a line break inside a name.
    _write(folder, "202401-tripdata.csv", HEADER + "\n"
           'A1,classic_bike,2024-01-01 10:00:00,2024-01-01 10:05:00,"Café ""Éloïse"", Plaza ",1,"Two\nLines",2,'
           "41.9,-87.6,41.8,-87.7,member\n"
           "A2,,2024-01-02 10:00:00,,,,,,,,,,\n")
    _write(folder, "202402-tripdata.csv", HEADER + "\n" + "A3,\"\",2024-02-01 10:00:00,,,,,,,,,,member\n")
    rows = {r.ride_id: r for r in read_trips_csv(spark, folder).collect()}
    assert set(rows) == {"A1", "A2", "A3"}
    assert rows["A3"].rideable_type == "" and rows["A3"].source_file == "202402-tripdata.csv"
    assert rows["A1"].start_station_name == 'Café "Éloïse", Plaza '
    assert rows["A1"].end_station_name == "Two\nLines"
    assert rows["A1"].started_at == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert rows["A1"].source_file == "202401-tripdata.csv"
    assert rows["A2"].rideable_type is None and rows["A2"].ended_at is None


def test_only_files_with_line_breaks_in_quotes_are_read_whole(spark):
    folder = _scratch()
    for name, text in (("a b%2.csv", '"Two\nLines"'), ("plain.csv", '"quote "" inside"'), ("more.csv", "none")):
        _write(folder, name, HEADER + "\n" + "".join(f"{name}{i},,,,{text},,,,,,,,\n" for i in range(3000)))
    found = {unquote(file).rsplit("/", 1)[1]: is_open for file, is_open in files_with_quoted_breaks(spark, folder).items()}
    assert found == {"a b%2.csv": True, "plain.csv": False, "more.csv": False}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        trips = read_trips_csv(spark, folder)
        trips = trips.withColumn("task", F.spark_partition_id())
        tasks = trips.groupBy("start_station_name").agg(F.count("*").alias("n"), F.count_distinct("task").alias("tasks")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r.start_station_name: r.n for r in tasks} == {"Two\nLines": 3000, 'quote " inside': 3000, "none": 3000}
    assert {r.start_station_name: r.tasks > 1 for r in tasks} == {"Two\nLines": False, 'quote " inside': True, "none": True}


def test_saved_results_follow_their_tables(spark):
    tables = _scratch()
    rides = spark.read.parquet(f"{data_dir('sf0.001')}/rides.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/station_overrides.parquet").write.parquet(f"{tables}/station_overrides.parquet")
    rides.where("started_at < '2021-01-01'").write.parquet(f"{tables}/rides.parquet")
    first = monthly_stats_export(spark, tables)
    assert set(monthly_stats_export(spark, tables).inputFiles()) == set(first.inputFiles())
    rides.where("started_at >= '2021-01-01'").write.mode("append").parquet(f"{tables}/rides.parquet")
    assert monthly_stats_export(spark, tables).count() > first.count()


def test_trip_load_fails_on_missing_ride_id(spark):
    folder = _scratch()
    _write(folder, "202401-tripdata.csv", HEADER + "\n,classic_bike,2024-01-01 10:00:00,,,,,,,,,,member\n")
    with pytest.raises(Exception, match="ride_id"):
        read_trips_csv(spark, folder).collect()


def test_required_fields_are_checked_whatever_is_read(spark):
    trips = _write(_scratch(), "202101-tripdata.csv", HEADER + "\n,classic_bike" + "," * 11 + "\n")
    with pytest.raises(Exception, match="ride_id"):
        read_trips_csv(spark, trips).count()
    vaults = _write(_scratch(), "vaults.json", '[{"name": "no id"}]')
    with pytest.raises(Exception, match="id is null"):
        read_vaults(spark, vaults).count()
    items = _write(_scratch(), "items.json", '[{"id": "a", "title": "t", "updated_at": "2024-01-01T00:00:00Z", "vault": {"id": "v"}}]')
    with pytest.raises(Exception, match="last_edited_by"):
        read_items(spark, items).count()


def test_trip_load_fails_on_unparsable_value(spark):
    folder = _scratch()
    _write(folder, "202401-tripdata.csv", HEADER + "\nA1,classic_bike,2024-01-01 10:00:00,,,,,,north,,,,member\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_trips_csv(spark, folder).collect()


# Made-up titles with every kind of awkward text.
TITLES = ['plain', 'comma, inside', 'quote " inside', 'line\nbreak', '  padded  ', '', None, 'emoji 🔑 漢字']


def test_csv_export_round_trip(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("t", T.StringType()),
                           T.StructField("ts", T.TimestampNTZType()), T.StructField("x", T.DoubleType())])
    rows = [(i, t, dt.datetime(2024, 1, 1, 0, 0, i, 123456 * (i % 2)), 1 / 3 + i) for i, t in enumerate(TITLES)]
    path = os.path.join(_scratch(), "out")
    export_csv(spark.createDataFrame(rows, schema), path)
    back = sorted(tuple(r) for r in read_csv_export(spark, path, schema).collect())
    assert back == sorted(rows, key=lambda r: r[0])


def test_nested_columns_become_json_text(spark):
    df = spark.createDataFrame([("2024-01", [("member", None)])],
                               "ym string, usage array<struct<member_type: string, total_rides: bigint>>")
    path = os.path.join(_scratch(), "out")
    export_csv(df, path)
    text = read_csv_export(spark, path, T.StructType([T.StructField("ym", T.StringType()),
                                                      T.StructField("usage", T.StringType())])).first()
    assert json.loads(text.usage) == [{"member_type": "member", "total_rides": None}]


def test_json_export_keeps_nulls(spark):
    df = spark.createDataFrame([("a", None)], "k string, v string")
    path = os.path.join(_scratch(), "out")
    export_json(df, path)
    lines = [line for f in os.listdir(path) if f.endswith(".json")
             for line in open(os.path.join(path, f), encoding="utf-8")]
    assert json.loads(lines[0]) == {"k": "a", "v": None}
    assert read_json_export(spark, path, df.schema).first() == ("a", None)


def test_report_has_header_when_empty(spark):
    path = os.path.join(_scratch(), "report")
    assert write_report_csv(spark.createDataFrame([], REPORT_SCHEMA), path) == 0
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".csv"))
    assert text.splitlines()[0] == "itemID,itemName,itemUpdatedAt,itemAge"


def test_item_listing_requires_keys(spark):
    folder = _scratch()
    # Made-up item listings: the second lacks last_edited_by.
    good = {"id": "i1", "title": 'x "y"', "version": 1, "vault": {"id": "v1", "name": "Ops"}, "category": "LOGIN",
            "last_edited_by": "u1", "created_at": "2020-01-01T00:00:00Z", "updated_at": "2020-01-01T00:00:00Z",
            "extra": "ignored"}
    _write(folder, "good.json", json.dumps([good]))
    row = read_items(spark, os.path.join(folder, "good.json")).first()
    assert (row.id, row.title, row.vault_id, row.vault_name) == ("i1", 'x "y"', "v1", "Ops")
    bad = dict(good)
    del bad["last_edited_by"]
    _write(folder, "bad.json", json.dumps([bad]))
    with pytest.raises(Exception, match="last_edited_by"):
        read_items(spark, os.path.join(folder, "bad.json")).collect()


def test_cached_result_reuses_only_complete_output(spark):
    path = os.path.join(_scratch(), "cache")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(len(calls),)], "n int")

    def write(df, p):
        df.write.parquet(p)

    def read(s, p):
        return s.read.parquet(p)

    assert cached_result(spark, path, build, write, read).first().n == 1
    assert cached_result(spark, path, build, write, read).first().n == 1
    [version] = complete_versions(spark, path)
    # Removing the marker makes the saved result look like a stopped write.
    os.remove(os.path.join(version.removeprefix("file:"), "_SUCCESS"))
    assert cached_result(spark, path, build, write, read).first().n == 2
    assert len(calls) == 2
    assert len(complete_versions(spark, path)) == 1


def test_vault_and_user_listings_as_arrays_and_json_lines(spark):
    folder = _scratch()
    # Made-up vault and user listings.
    vaults = [{"id": "v1", "name": "Private ", "type": "PERSONAL", "can_manage": True, "created_at": "2020-01-01T00:00:00Z"},
              {"id": "v2", "name": "Infra – Prod", "type": "USER_CREATED", "can_manage": False,
               "created_at": "2020-01-01T00:00:00Z"}]
    users = [{"id": "u1", "name": "Ann", "email": "Ann@Example.com", "type": "MEMBER", "state": "ACTIVE",
              "created_at": "2020-01-01T00:00:00Z"}]
    _write(folder, "vaults.json", json.dumps(vaults))
    _write(folder, "users.jsonl", "\n".join(json.dumps(u) for u in users) + "\n")
    got = sorted((r.id, r.name, r.can_manage) for r in read_vaults(spark, os.path.join(folder, "vaults.json")).collect())
    assert got == [("v1", "Private ", True), ("v2", "Infra – Prod", False)]
    user = read_users(spark, os.path.join(folder, "users.jsonl"), json_lines=True).first()
    assert (user.id, user.email, user.state) == ("u1", "Ann@Example.com", "ACTIVE")
    _write(folder, "broken.json", '[{"id": "v1", "name": ')
    with pytest.raises(Exception):
        read_vaults(spark, os.path.join(folder, "broken.json")).collect()


def test_arrays_with_an_object_on_each_line_are_read_by_several_tasks(spark):
    # Made-up vault listings.
    folder, vaults = _scratch(), [{"id": f"v{i}", "name": 'a, ] [ { "b"\n' + "x" * 500} for i in range(400)]
    lines = ",\n".join(json.dumps(v) for v in vaults)
    layouts = {"lines": f"[{lines}]", "own": f"[\n{lines}\n]\n", "leading": "[" + lines.replace("},\n", "}\n,") + "\n]",
               "one": json.dumps(vaults), "pretty": json.dumps(vaults, indent=2)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        for name, text in layouts.items():
            got = read_vaults(spark, _write(folder, f"{name}.json", text))
            assert sorted((r.id, r.name) for r in got.collect()) == sorted((v["id"], v["name"]) for v in vaults)
            assert (got.rdd.getNumPartitions() > 4) == (name != "pretty")
        for name, text in {"cut": f"[{lines},", "open": f"[{lines}", "no_comma": "[" + lines.replace("},\n", "}\n", 1) + "]"}.items():
            with pytest.raises(Exception, match="(?i)malformed"):
                read_vaults(spark, _write(folder, f"{name}.json", text)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
