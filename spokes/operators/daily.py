"""The weekday report: per month and rider type, a Total and one element per weekday.

Trips are read once. One aggregate by month, rider type and weekday keeps
counts, maxima, sums and non-null counts (combined map-side, so a busy
station or month costs nothing extra). A second aggregate over those few
rows per month and rider type builds the Total from the partial results
(never by averaging averages), finds the busiest weekday count and gathers
the ordered elements, all in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.functions import clock_text, rounded_mean, weekday_number, year_month

GROUP_KEYS = ["year_month", "member_type"]
TOTAL = "Total"


def weekday_metrics(trips: DataFrame, *keys: str) -> DataFrame:
    """Partial measures per month, rider type and weekday, and per ``keys``; all durations kept.

    Columns ``year_month, member_type, day_number, start_day_of_week,
    day_count, max_seconds, sum_seconds, n_seconds``.
    """
    return (trips
            .groupBy(*keys, year_month("started_at").alias("year_month"), "member_type",
                     weekday_number("started_at").alias("day_number"), "start_day_of_week")
            .agg(F.count(F.lit(1)).alias("day_count"),
                 F.max("trip_duration_seconds").alias("max_seconds"),
                 F.sum("trip_duration_seconds").alias("sum_seconds"),
                 F.count("trip_duration_seconds").alias("n_seconds")))


def merged_weekdays(parts: DataFrame) -> DataFrame:
    """:func:`weekday_metrics` of all trips, from those of disjoint parts such as monthly files."""
    return parts.groupBy(*GROUP_KEYS, "day_number", "start_day_of_week").agg(
        F.sum("day_count").alias("day_count"), F.max("max_seconds").alias("max_seconds"),
        F.sum("sum_seconds").alias("sum_seconds"), F.sum("n_seconds").alias("n_seconds"))


def _element(day_number: Column, is_max: Column, name: Column, count: Column,
             max_seconds: Column, sum_seconds: Column, n_seconds: Column) -> Column:
    return F.struct(day_number.cast("int").alias("day_number"),
                    is_max.alias("is_max_rides"),
                    name.alias("start_day_of_week"),
                    count.alias("day_count"),
                    clock_text(max_seconds).alias("max_duration"),
                    clock_text(rounded_mean(sum_seconds, n_seconds)).alias("avg_duration"))


def day_elements(days: DataFrame) -> DataFrame:
    """Per month and rider type, the ordered elements with their day numbers, from :func:`weekday_metrics`.

    Columns ``year_month, member_type, elements``; each element is
    ``day_number, is_max_rides, start_day_of_week, day_count, max_duration,
    avg_duration``. The Total (day 0) comes first, then the weekdays with
    trips, Sunday (1) to Saturday (7). Groups with a null month or rider
    type get only the Total. ``is_max_rides`` is true on every weekday whose
    count equals the group's highest weekday count and null otherwise.
    """
    known = (F.col("year_month").isNotNull() & F.col("member_type").isNotNull()
             & F.col("day_number").isNotNull())
    weekday = F.struct("day_number", "start_day_of_week", "day_count", "max_seconds", "sum_seconds", "n_seconds")
    groups = days.groupBy(*GROUP_KEYS).agg(
        F.sum("day_count").alias("total_count"),
        F.max("max_seconds").alias("total_max"),
        F.sum("sum_seconds").alias("total_sum"),
        F.sum("n_seconds").alias("total_n"),
        F.max(F.when(known, F.col("day_count"))).alias("busiest"),
        F.array_sort(F.collect_list(F.when(known, weekday))).alias("weekdays"))
    total = _element(F.lit(0), F.lit(None).cast("boolean"), F.lit(TOTAL), F.col("total_count"),
                     F.col("total_max"), F.col("total_sum"), F.col("total_n"))
    weekdays = F.transform("weekdays", lambda d: _element(
        d["day_number"], F.when(d["day_count"] == F.col("busiest"), F.lit(True)), d["start_day_of_week"],
        d["day_count"], d["max_seconds"], d["sum_seconds"], d["n_seconds"]))
    return groups.select(*GROUP_KEYS, F.concat(F.array(total), weekdays).alias("elements"))


def daily_summary_rows(trips: DataFrame) -> DataFrame:
    """The weekday report flat: one row per month, rider type and day element.

    Columns ``year_month, member_type, day_number, start_day_of_week,
    is_max_rides, day_count, max_duration, avg_duration``; day number 0 is
    the Total, else Sunday = 1 to Saturday = 7.
    """
    return day_elements(weekday_metrics(trips)).select(*GROUP_KEYS, F.inline("elements")).select(
        *GROUP_KEYS, "day_number", "start_day_of_week", "is_max_rides", "day_count", "max_duration",
        "avg_duration")


def daily_summary(trips: DataFrame) -> DataFrame:
    """The nested weekday report over cleaned trips, ordered by month and rider type."""
    return daily_summary_of(weekday_metrics(trips))


def daily_summary_of(days: DataFrame) -> DataFrame:
    """:func:`daily_summary` from the weekday measures of all trips."""
    nested = day_elements(days).select(*GROUP_KEYS, F.transform("elements", lambda e: F.struct(
        e["is_max_rides"].alias("is_max_rides"),
        e["start_day_of_week"].alias("start_day_of_week"),
        e["day_count"].alias("day_count"),
        e["max_duration"].alias("max_duration"),
        e["avg_duration"].alias("avg_duration"))).alias("day_metrics"))
    return nested.orderBy(F.col("year_month").asc_nulls_first(), F.col("member_type").asc_nulls_first())


def busiest_weekdays(trips: DataFrame) -> DataFrame:
    """The busiest weekday or weekdays per month and rider type (ties give several rows)."""
    return (daily_summary_rows(trips).where(F.col("is_max_rides"))
            .select(*GROUP_KEYS, "start_day_of_week", "day_count"))
