"""Jobs with no reference SQL: checked against a brute-force pandas version or against the jobs they reuse."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from spokes.operators import distributions
from spokes.plans import exports, trip_reports, trip_tables
from spokes.session import work_dir
from tests.conftest import assert_same_rows, data_dir, spark_rows


@pytest.fixture(scope="module")
def small_dir():
    return data_dir("sf0.01")


def test_describe_matches_pandas(spark, small_dir):
    sample = trip_reports.chart_sample(spark, small_dir)
    pdf = sample.toPandas()
    stats = {(r.column, r.statistic): r.value for r in distributions.describe_trips(sample).collect()}
    for col in ("index", "trip_duration_minutes"):
        values = pdf[col].dropna().astype(float)
        assert int(stats[(col, "count")]) == len(values)
        assert float(stats[(col, "mean")]) == pytest.approx(values.mean())
        assert float(stats[(col, "std")]) == pytest.approx(values.std(ddof=1))
        assert float(stats[(col, "min")]) == pytest.approx(values.min())
        assert float(stats[(col, "max")]) == pytest.approx(values.max())
        for share in (25, 50, 75):
            assert float(stats[(col, f"{share}%")]) == pytest.approx(values.quantile(share / 100))
    for col in ("ride_id", "rideable_type", "start_station_name", "member_type"):
        values = pdf[col].dropna()
        counts = values.value_counts()
        best = counts.max()
        assert int(stats[(col, "count")]) == len(values)
        assert int(stats[(col, "distinct")]) == values.nunique()
        assert stats[(col, "top")] == min(v for v, c in counts.items() if c == best)
        assert int(stats[(col, "freq")]) == best
    for name, value in (("min", pdf.started_at.min()), ("mean", pdf.started_at.mean()), ("25%", pdf.started_at.quantile(0.25))):
        assert abs(pd.Timestamp(stats[("started_at", name)]) - value) < pd.Timedelta("1ms")


def test_quartiles_are_exact_for_many_values(spark):
    stats = {r.statistic: r.value for r in distributions.describe_trips(spark.range(1, 200_001)).collect()}
    assert [float(stats[q]) for q in ("25%", "50%", "75%")] == [50_000.75, 100_000.5, 150_000.25]


def test_chart_refresh_writes_every_chart_as_the_jobs_compute_it(spark, small_dir):
    out = work_dir(spark, "chart_refresh_test")
    written = {r.chart: (r.path, r.rows) for r in exports.chart_tables_refresh(spark, small_dir, out).collect()}
    jobs = {
        "monthly_rides_pivot": trip_reports.monthly_rides_pivot,
        "monthly_duration_pivot": trip_reports.monthly_duration_pivot,
        "member_share": trip_reports.member_share,
        "bike_type_crosstab": trip_reports.bike_type_crosstab,
        "top_start_stations": trip_reports.top_start_stations,
        "rider_counts": trip_reports.rider_counts,
        "duration_histogram": trip_reports.duration_histogram,
        "duration_box_stats": trip_reports.duration_box_stats,
        "duration_box_stats_by_bike": trip_reports.duration_box_stats_by_bike,
        "duration_density": trip_reports.duration_density,
        "trip_overview": trip_reports.trip_overview,
        "mean_duration_by_member": trip_reports.mean_duration_by_member,
    }
    assert set(written) == set(jobs)
    for name, job in jobs.items():
        path, rows = written[name]
        saved = spark.read.parquet(path)
        assert saved.count() == rows
        digits = 7 if name == "duration_density" else 12
        assert_same_rows(spark_rows(saved, digits), spark_rows(job(spark, small_dir), digits))


def test_build_trip_tables_is_safe_to_rerun(spark):
    tables = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="trip-tables-")
    first = spark_rows(trip_tables.build_trip_tables(spark, tables, root))
    # A run stopped part-way leaves a stage version without its completion marker.
    stopped = os.path.join(root, "stations", "v=99991231T000000000000-stopped")
    spark.range(3).write.parquet(stopped)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    second = spark_rows(trip_tables.build_trip_tables(spark, tables, root))
    assert_same_rows(first, second)
    assert_same_rows(first, spark_rows(trip_tables.enriched_trips(spark, tables)))
    assert_same_rows(spark_rows(trip_tables.stage_table(spark, root, "enriched")), first)
    assert_same_rows(spark_rows(trip_tables.stage_table(spark, root, "cleaned")),
                     spark_rows(trip_tables.cleaned_trips(spark, tables)))
    assert_same_rows(spark_rows(trip_tables.stage_table(spark, root, "stations")),
                     spark_rows(trip_tables.stations(spark, tables)))
