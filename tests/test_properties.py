"""Property tests: on generated raw trips full of edge cases, the jobs equal their reference SQL.

The generated rows are made up for the test: ids repeat, station ids carry
``.0`` suffixes, coordinates sit exactly on rounding halves, durations are
negative or longer than a day, and any field may be null.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spokes.operators import clean, daily, monthly, stations
from spokes.plans import reference_sql as sql
from spokes.schemas import RAW_TRIPS
from tests.conftest import assert_same_rows, duck_rows, spark_rows

NAMES = [None, "Alpha", "Alpha ", "Été Plaza", "20", "Beta"]
IDS = [None, "9", "9.0", "10", "20", "A.0", ".0", "x.0.0"]
COORDS = [None, 41.8125, -41.8125, 41.9, -87.63, 0.0005, -0.0005, 41.90049]
RIDERS = [None, "member", "casual", "Member"]
BIKES = [None, "classic_bike", "electric_bike", "docked_bike"]

ARROW_SCHEMA = pa.schema([
    ("ride_id", pa.string()), ("rideable_type", pa.string()),
    ("started_at", pa.timestamp("us")), ("ended_at", pa.timestamp("us")),
    ("start_station_name", pa.string()), ("start_station_id", pa.string()),
    ("end_station_name", pa.string()), ("end_station_id", pa.string()),
    ("start_lat", pa.float64()), ("start_lng", pa.float64()), ("end_lat", pa.float64()), ("end_lng", pa.float64()),
    ("member_casual", pa.string()), ("source_file", pa.string()),
])
OVERRIDES_SCHEMA = pa.schema([("station_name", pa.string()), ("start_ids", pa.string()), ("end_ids", pa.string())])


@st.composite
def trip(draw):
    start = draw(st.one_of(st.none(), st.datetimes(dt.datetime(2023, 12, 25), dt.datetime(2024, 2, 5))))
    start = start.replace(microsecond=0) if start else None
    seconds = draw(st.one_of(st.none(), st.integers(-600, 200_000)))
    end = start + dt.timedelta(seconds=seconds) if start is not None and seconds is not None else None
    return (draw(st.sampled_from(["r1", "r2", "r3", "r4", "r5", "r6"])), draw(st.sampled_from(BIKES)), start, end,
            draw(st.sampled_from(NAMES)), draw(st.sampled_from(IDS)), draw(st.sampled_from(NAMES)),
            draw(st.sampled_from(IDS)), draw(st.sampled_from(COORDS)), draw(st.sampled_from(COORDS)),
            draw(st.sampled_from(COORDS)), draw(st.sampled_from(COORDS)), draw(st.sampled_from(RIDERS)),
            "202401-tripdata.csv")


def _duck(rows):
    con = duckdb.connect()
    con.register("rides", pa.Table.from_pylist([dict(zip(ARROW_SCHEMA.names, r)) for r in rows], ARROW_SCHEMA))
    con.register("station_overrides", pa.Table.from_pylist(
        [{"station_name": "Alpha", "start_ids": "9", "end_ids": None}], OVERRIDES_SCHEMA))
    return con


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip(), min_size=1, max_size=25))
def test_trip_jobs_equal_reference_sql(spark, rows):
    raw = spark.createDataFrame(rows, RAW_TRIPS)
    overrides = spark.createDataFrame([("Alpha", "9", None)], "station_name string, start_ids string, end_ids string")
    con = _duck(rows)
    cleaned = clean.clean_trips(raw)
    station_table = stations.build_stations(cleaned, overrides)
    enriched = stations.attach_station_uuids(cleaned, station_table)
    assert_same_rows(spark_rows(cleaned), duck_rows(con, sql.CLEAN_TRIPS))
    assert_same_rows(spark_rows(station_table), duck_rows(con, sql.STATIONS))
    assert_same_rows(spark_rows(enriched), duck_rows(con, sql.ENRICHED_TRIPS))
    assert_same_rows(spark_rows(daily.daily_summary(cleaned)), duck_rows(con, sql.DAILY_SUMMARY))
    assert_same_rows(spark_rows(monthly.monthly_member_stats(enriched)), duck_rows(con, sql.MONTHLY_MEMBER_STATS))
    assert_same_rows(spark_rows(monthly.monthly_member_stats_from_stations(cleaned, station_table)),
                     duck_rows(con, sql.MONTHLY_MEMBER_STATS))
