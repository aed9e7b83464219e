"""A start station holding a third of all trips, joined without a broadcast: same rows as the SQL."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import duckdb
from pyspark.sql import functions as F

from spokes.operators import sizing
from spokes.operators.clean import clean_trips
from spokes.operators.stations import attach_station_uuids, build_stations
from spokes.plans import reference_sql as sql
from spokes.sources import read_table
from tests.conftest import assert_same_rows, data_dir, duck_rows, spark_rows


def test_enrichment_without_broadcast_on_a_hot_station(spark, monkeypatch):
    tables = data_dir("sf0.001")
    rides = read_table(spark, tables, "rides")
    # Copies of every trip moved to one station make it hold more than a third of all rows.
    hot = rides.withColumn("ride_id", F.concat(F.lit("hot-"), "ride_id")).withColumn(
        "start_station_name", F.lit("Hot Dock"))
    skewed = rides.unionByName(hot)
    overrides = read_table(spark, tables, "station_overrides")
    monkeypatch.setattr(sizing, "BROADCAST_MAX_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        cleaned = clean_trips(skewed)
        enriched = attach_station_uuids(cleaned, build_stations(cleaned, overrides))
        buf = io.StringIO()
        with redirect_stdout(buf):
            enriched.explain()
        assert "SortMergeJoin" in buf.getvalue()
        got = spark_rows(enriched)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    con = duckdb.connect()
    con.register("rides", skewed.toArrow())
    con.register("station_overrides", overrides.toArrow())
    assert_same_rows(got, duck_rows(con, sql.ENRICHED_TRIPS))
