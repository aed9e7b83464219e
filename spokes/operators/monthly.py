"""Monthly rider reports over trips with a positive duration.

The nested monthly statistics give, per month, one entry for members and one
for casual riders: ride count, longest and mean duration, rides per bike
type and the five busiest start stations. All arrays are built from small
aggregates (one row per month, rider type and bike type or station), so no
task ever gathers trip rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import clock_text, rounded_mean, year_month
from spokes.operators.clean import positive_trips
from spokes.operators.sizing import broadcast_if_small
from spokes.operators.stations import station_lookup
from spokes.session import checkpointed

#: The rider types the monthly reports describe, in report order.
RIDER_TYPES = ("member", "casual")


def _with_month(trips: DataFrame) -> DataFrame:
    return positive_trips(trips).withColumn("year_month", year_month("started_at"))


def station_ride_counts(trips: DataFrame) -> DataFrame:
    """Rides per month, rider type and start station (name and uuid); nulls are groups."""
    return (_with_month(trips)
            .groupBy("year_month", "member_type", "start_station_name", "start_station_uuid")
            .agg(F.count(F.lit(1)).alias("total_rides")))


def bike_ride_counts(trips: DataFrame) -> DataFrame:
    """Rides per month, rider type and bike type; nulls are groups."""
    return (_with_month(trips)
            .groupBy("year_month", "member_type", "rideable_type")
            .agg(F.count(F.lit(1)).alias("total_rides")))


def top_stations_per_month(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest start stations per month and rider type, as an ordered array.

    Ties are broken by station name, then uuid, ascending with nulls first.
    """
    order = Window.partitionBy("year_month", "member_type").orderBy(
        F.col("total_rides").desc(), F.col("start_station_name").asc_nulls_first(),
        F.col("start_station_uuid").asc_nulls_first())
    ranked = counts.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)
    ordered = F.array_sort(F.collect_list(F.struct(
        "rank", F.col("start_station_name").alias("station_name"),
        F.col("start_station_uuid").alias("station_uuid"), "total_rides")))
    return ranked.groupBy("year_month", "member_type").agg(
        F.transform(ordered, lambda e: F.struct(
            e["station_name"].alias("station_name"), e["station_uuid"].alias("station_uuid"),
            e["total_rides"].alias("total_rides"))).alias("top_stations"))


def bike_usage(counts: DataFrame) -> DataFrame:
    """Rides per bike type gathered per month and rider type, sorted by bike type (nulls first)."""
    return counts.groupBy("year_month", "member_type").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("rideable_type").alias("bike_type"), "total_rides"))).alias("bike_usage"))


def member_month_metrics(trips: DataFrame) -> DataFrame:
    """Per month: for each rider type, its rides and its longest and mean duration as text."""
    monthly = _with_month(trips)
    secs = F.col("trip_duration_seconds")
    aggs = []
    for rider in RIDER_TYPES:
        is_rider = F.col("member_type") == rider
        aggs += [F.count_if(is_rider).alias(f"{rider}_rides"),
                 F.max(F.when(is_rider, secs)).alias(f"{rider}_max"),
                 F.sum(F.when(is_rider, secs)).alias(f"{rider}_sum"),
                 F.count(F.when(is_rider, secs)).alias(f"{rider}_n")]
    return monthly.groupBy("year_month").agg(*aggs)


def _usage_entry(rider: str, with_details: bool) -> Column:
    fields = [F.lit(rider).alias("member_type"),
              F.col(f"{rider}_rides").alias("total_rides"),
              clock_text(f"{rider}_max").alias("max_duration"),
              clock_text(rounded_mean(f"{rider}_sum", f"{rider}_n")).alias("avg_duration")]
    if with_details:
        fields += [F.col(f"{rider}_bikes").alias("bike_usage"),
                   F.col(f"{rider}_tops").alias("top_stations")]
    return F.struct(*fields)


def _fine_counts(trips: DataFrame, keys: list[str]) -> DataFrame:
    secs = F.col("trip_duration_seconds")
    return (_with_month(trips).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rides"), F.max(secs).alias("max_seconds"),
                 F.sum(secs).alias("sum_seconds"), F.count(secs).alias("n_seconds")))


def _with_start_uuid(counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Adds ``start_station_uuid`` to aggregated rows by start station name (as trip enrichment does)."""
    lookup = broadcast_if_small(checkpointed(station_lookup(stations)))
    named = lookup.select(F.col("station_name").alias("_name"), F.col("uuid").alias("start_station_uuid"))
    return counts.join(named, counts.start_station_name == named._name, "left").drop("_name")


def _report_from_counts(fine: DataFrame, k: int) -> DataFrame:
    aggs = []
    for rider in RIDER_TYPES:
        is_rider = F.col("member_type") == rider
        aggs += [F.coalesce(F.sum(F.when(is_rider, F.col("rides"))), F.lit(0)).alias(f"{rider}_rides"),
                 F.max(F.when(is_rider, F.col("max_seconds"))).alias(f"{rider}_max"),
                 F.sum(F.when(is_rider, F.col("sum_seconds"))).alias(f"{rider}_sum"),
                 F.sum(F.when(is_rider, F.col("n_seconds"))).alias(f"{rider}_n")]
    metrics = fine.groupBy("year_month").agg(*aggs)
    riders = fine.where(F.col("member_type").isin(*RIDER_TYPES))
    station_counts = (riders.groupBy("year_month", "member_type", "start_station_name", "start_station_uuid")
                      .agg(F.sum("rides").alias("total_rides")))
    bike_counts = riders.groupBy("year_month", "member_type", "rideable_type").agg(F.sum("rides").alias("total_rides"))
    details = bike_usage(bike_counts).join(top_stations_per_month(station_counts, k),
                                           ["year_month", "member_type"])
    details_by_month = details.groupBy("year_month").agg(*[
        F.first(F.when(F.col("member_type") == rider, F.col(name)), ignorenulls=True).alias(f"{rider}_{short}")
        for rider in RIDER_TYPES for name, short in (("bike_usage", "bikes"), ("top_stations", "tops"))])
    return (metrics.join(details_by_month, "year_month", "left")
            .select("year_month", F.array(*[_usage_entry(r, True) for r in RIDER_TYPES]).alias("member_usage"))
            .orderBy(F.col("year_month").asc_nulls_first()))


def monthly_member_stats(trips: DataFrame, k: int = 5) -> DataFrame:
    """The nested monthly report over enriched trips, ordered by month.

    One row per month of trips with a positive duration. ``member_usage``
    always has two entries, ``member`` then ``casual``; a rider type with no
    trips that month has 0 rides and null durations and arrays. Trips of
    other rider types count in neither entry but still make their month
    appear.

    Trips are aggregated once, by month, rider type, start station and bike
    type, and that small result is checkpointed; the monthly measures, the
    bike counts and the station counts are all rolled up from it, so the
    trips are read a single time.
    """
    fine = _fine_counts(trips, ["year_month", "member_type", "start_station_name", "start_station_uuid",
                                "rideable_type"])
    return _report_from_counts(checkpointed(fine), k)


def monthly_member_stats_from_stations(cleaned: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """:func:`monthly_member_stats` from cleaned trips and the station table, without enriching trips.

    A trip's start uuid is a function of its start station name, so trips
    are aggregated by name and the uuid is attached to the aggregate. The
    join then touches one row per month, rider type, station and bike type
    instead of every trip, even when the station lookup is too large to
    broadcast.
    """
    return monthly_member_stats_of(month_counts(cleaned), stations, k)


def month_counts(cleaned: DataFrame, *keys: str) -> DataFrame:
    """Trips with a positive duration per month, rider type, start station and bike type, and per ``keys``.

    Counts, maxima and sums, so that the counts of parts of the trips can be
    put together.
    """
    return _fine_counts(cleaned, [*keys, "year_month", "member_type", "start_station_name", "rideable_type"])


def monthly_member_stats_of(counts: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """:func:`monthly_member_stats` from :func:`month_counts`, whose rows may repeat for parts of the trips."""
    return _report_from_counts(checkpointed(_with_start_uuid(counts, stations)), k)


def station_ride_counts_from_stations(cleaned: DataFrame, stations: DataFrame) -> DataFrame:
    """:func:`station_ride_counts` from cleaned trips and the station table, joining only the aggregate."""
    counts = (_with_month(cleaned).groupBy("year_month", "member_type", "start_station_name")
              .agg(F.count(F.lit(1)).alias("total_rides")))
    return _with_start_uuid(counts, stations).select(
        "year_month", "member_type", "start_station_name", "start_station_uuid", "total_rides")


def monthly_usage_brief(trips: DataFrame) -> DataFrame:
    """The monthly report without the bike and station arrays, in ``usage_details``."""
    return (member_month_metrics(trips)
            .select("year_month", F.array(*[_usage_entry(r, False) for r in RIDER_TYPES]).alias("usage_details"))
            .orderBy(F.col("year_month").asc_nulls_first()))
