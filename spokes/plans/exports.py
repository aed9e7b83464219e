"""Export and refresh jobs of the analysis run.

The monthly statistics and the chart sample are the two expensive inputs of
the charts. Both are saved once and reused by later runs, until the trips or
station overrides they come from change; every chart table is then derived
from the saved copies.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.operators import charts, daily, distributions
from spokes.plans import trip_reports
from spokes.plans.trip_tables import cleaned_trips
from spokes.schemas import DAILY_SUMMARY, MONTHLY_MEMBER_STATS, TRIP_SAMPLE
from spokes.session import cache_dir, work_dir
from spokes.sources.exports import (
    cached_result,
    export_csv,
    export_json,
    read_csv_export,
    read_json_export,
)
from spokes.sources.paths import fingerprint
from spokes.sources.tables import table_path, write_table

#: Bump when a cached result's definition changes, so old copies are not reused.
CACHE_VERSION = "v3"

MONTHLY_STATS_TEXT = T.StructType([
    T.StructField("year_month", T.StringType()),
    T.StructField("member_usage", T.StringType()),
])


def _saved(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a result of the current tables is saved."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    inputs = fingerprint(spark, *(table_path(tables_dir, table) for table in ("rides", "station_overrides")))
    return cache_dir(spark, f"{CACHE_VERSION}/{digest}/{name}/{inputs}")


def monthly_stats_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The monthly statistics as CSV (nested values as JSON text), reused when already saved."""
    path = path or _saved(spark, tables_dir, "monthly_member_stats_csv")
    return cached_result(
        spark, path,
        build=lambda: trip_reports.monthly_member_stats(spark, tables_dir),
        write=export_csv,
        read=lambda s, p: read_csv_export(s, p, MONTHLY_STATS_TEXT))


def sample_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The chart sample as CSV, reused when already saved."""
    path = path or _saved(spark, tables_dir, "trip_sample_csv")
    return cached_result(
        spark, path,
        build=lambda: trip_reports.chart_sample(spark, tables_dir).orderBy("index"),
        write=export_csv,
        read=lambda s, p: read_csv_export(s, p, TRIP_SAMPLE))


def daily_summary_json_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Writes the weekday report as JSON Lines with nulls kept and returns it read back."""
    path = path or work_dir(spark, "daily_summary_json")
    export_json(daily.daily_summary(cleaned_trips(spark, tables_dir)), path)
    return read_json_export(spark, path, DAILY_SUMMARY)


def _monthly_from_text(saved: DataFrame) -> DataFrame:
    usage_type = MONTHLY_MEMBER_STATS["member_usage"].dataType
    return saved.select("year_month", F.from_json("member_usage", usage_type).alias("member_usage"))


def chart_tables_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The analysis run: reuse or build the monthly statistics and sample, then write every chart table.

    Returns one row per chart table written: ``chart, path, rows``.
    """
    out_dir = out_dir or work_dir(spark, "charts")
    monthly = _monthly_from_text(monthly_stats_export(spark, tables_dir))
    sample = sample_export(spark, tables_dir)
    units = charts.usage_units(charts.flatten_member_usage(monthly))
    tables = {
        "monthly_rides_pivot": charts.monthly_rides_pivot(units),
        "monthly_duration_pivot": charts.monthly_duration_pivot(units),
        "member_share": charts.member_share(sample),
        "bike_type_crosstab": charts.bike_type_crosstab(sample),
        "top_start_stations": charts.top_start_stations(sample),
        "rider_counts": charts.rider_counts(sample),
        "duration_histogram": distributions.duration_histogram(sample),
        "duration_box_stats": distributions.duration_box_stats(sample, "member_type"),
        "duration_box_stats_by_bike": distributions.duration_box_stats(sample, "rideable_type"),
        "duration_density": distributions.duration_density(sample),
        "trip_overview": distributions.trip_overview(sample),
        "mean_duration_by_member": charts.mean_duration_by_member(sample),
    }
    written = []
    for name, table in tables.items():
        path = f"{out_dir}/{name}"
        scan = write_table(table, path)
        written.append(scan.agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(name).alias("chart"), F.lit(path).alias("path"), "rows"))
    result = written[0]
    for part in written[1:]:
        result = result.unionByName(part)
    return result
