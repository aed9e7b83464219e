"""Invariants of the trip tables and reports, and the shape of their physical plans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from spokes.operators import charts, daily, distributions, monthly
from spokes.operators.clean import clean_trips
from spokes.operators.sample import trip_sample
from spokes.plans import trip_reports, trip_tables
from spokes.sources import read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def rides(spark, sf_dir):
    return read_table(spark, sf_dir, "rides")


@pytest.fixture(scope="module")
def enriched(spark, sf_dir):
    return trip_tables.enriched_trips(spark, sf_dir)


def test_cleaning_and_enrichment_keep_the_row_count(rides, enriched):
    n = rides.count()
    assert clean_trips(rides).count() == n
    assert enriched.count() == n


def test_station_uuids_are_unique(spark, sf_dir):
    st = trip_tables.stations(spark, sf_dir)
    assert st.select("uuid").distinct().count() == st.count()


def test_weekday_counts_add_up_to_total(spark, sf_dir):
    rows = daily.daily_summary_rows(trip_tables.cleaned_trips(spark, sf_dir)).collect()
    totals = {(r.year_month, r.member_type): r.day_count for r in rows if r.day_number == 0}
    weekdays = {}
    for r in rows:
        if r.day_number:
            weekdays[(r.year_month, r.member_type)] = weekdays.get((r.year_month, r.member_type), 0) + r.day_count
    for key, total in totals.items():
        if key[0] is not None and key[1] is not None:
            assert weekdays[key] == total


def test_bike_counts_add_up_to_rides(enriched):
    for row in monthly.monthly_member_stats(enriched).collect():
        for usage in row.member_usage:
            if usage.bike_usage is not None:
                assert sum(b.total_rides for b in usage.bike_usage) == usage.total_rides
            if usage.top_stations is not None:
                assert len(usage.top_stations) <= 5


def test_sample_index_is_one_to_n_and_stable(enriched):
    first = trip_sample(enriched)
    again = trip_sample(enriched.repartition(5))
    indexes = sorted(r["index"] for r in first.collect())
    assert indexes == list(range(1, len(indexes) + 1))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_histogram_densities_integrate_to_one(spark, sf_dir):
    rows = trip_reports.duration_histogram(spark, sf_dir).collect()
    assert len(rows) == 50
    assert sum(r.density * (r.upper - r.lower) for r in rows) == pytest.approx(1.0)


def test_density_integrates_to_about_one(spark, sf_dir):
    rows = trip_reports.duration_density(spark, sf_dir).collect()
    step = rows[1].x - rows[0].x
    assert sum(r.density for r in rows) * step == pytest.approx(1.0, rel=1e-2)


def test_reports_do_not_depend_on_partitioning(spark, sf_dir, enriched):
    a = monthly.monthly_member_stats(enriched).collect()
    b = monthly.monthly_member_stats(enriched.repartition(13)).collect()
    assert a == b


def test_reports_do_not_depend_on_session_time_zone(spark, sf_dir):
    before = trip_reports.daily_summary(spark, sf_dir).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        after = trip_reports.daily_summary(spark, sf_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_empty_input_gives_empty_reports(spark, rides):
    none = clean_trips(rides.limit(0))
    assert daily.daily_summary(none).count() == 0
    assert distributions.duration_histogram(none.withColumn(
        "trip_duration_minutes", F.col("trip_duration_seconds") / 60)).count() == 0
    assert charts.member_share(none).count() == 0


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = plan_text(trip_reports.monthly_bike_usage(spark, sf_dir))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("start_station_name" not in line for line in read_schema)


def test_core_plans_stay_on_the_jvm(spark, sf_dir):
    for job in (trip_reports.daily_summary, trip_reports.monthly_member_stats, trip_reports.station_id_lists,
                trip_reports.busiest_weekdays):
        plan = plan_text(job(spark, sf_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stations_are_broadcast_into_trips(spark, sf_dir):
    plan = plan_text(trip_tables.enriched_trips(spark, sf_dir))
    assert "BroadcastHashJoin" in plan


def test_no_window_over_trip_rows_in_one_partition(spark, sf_dir, enriched):
    plan = plan_text(trip_sample(enriched))
    assert "RowNumber" not in plan and "row_number" not in plan


def test_broadcast_only_below_the_byte_limit(spark, sf_dir):
    from spokes.operators.sizing import broadcast_if_small, table_bytes
    stations = trip_tables.stations(spark, sf_dir).select("station_name")
    trips = trip_tables.cleaned_trips(spark, sf_dir).select("start_station_name")
    big = trips.join(broadcast_if_small(stations, max_bytes=1),
                     trips.start_station_name == stations.station_name, "left")
    small = trips.join(broadcast_if_small(stations),
                       trips.start_station_name == stations.station_name, "left")
    assert big.count() == small.count()
    assert "BroadcastHashJoin" in plan_text(small)
    long = spark.createDataFrame([("x" * 100_000,)], "name string")
    assert table_bytes(long) > 100_000
    assert "broadcast" not in broadcast_if_small(long, 50_000)._jdf.queryExecution().logical().toString().lower()


def test_empty_sample_gives_empty_index_and_null_overview(spark, enriched):
    empty = trip_sample(enriched.limit(0))
    assert empty.count() == 0
    row = distributions.trip_overview(empty).collect()
    assert len(row) == 1
    assert row[0].total_rides == 0
    assert all(v is None for k, v in row[0].asDict().items() if k != "total_rides")


def test_flattened_usage_is_the_same_from_full_statistics_and_brief(spark, sf_dir, enriched):
    full = charts.flatten_member_usage(monthly.monthly_member_stats(enriched))
    brief = charts.flatten_member_usage(monthly.monthly_usage_brief(trip_tables.cleaned_trips(spark, sf_dir)))
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, brief.collect()))


def test_chart_tables_agree_on_indexed_and_unindexed_sample(spark, sf_dir):
    indexed = trip_reports.chart_sample(spark, sf_dir)
    rows = trip_reports.sampled_trips(spark, sf_dir)
    for table in (charts.member_share, charts.rider_counts, distributions.trip_overview,
                  distributions.duration_histogram):
        assert sorted(map(tuple, table(indexed).collect())) == sorted(map(tuple, table(rows).collect()))
