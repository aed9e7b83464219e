"""Chart tables: monthly usage in chart units, rider shares, crosstabs and top stations.

They read either the monthly statistics or trips (the chart sample or the
full cleaned table). Pivot values are passed explicitly, which fixes the
output schema and saves Spark a job to discover them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import clock_text, minutes_from_clock_text, rounded_mean

RIDER_TYPES = ("member", "casual")
#: Bike types the crosstab reports, in column order.
BIKE_TYPES = ("classic_bike", "docked_bike", "electric_bike")


def flatten_member_usage(monthly: DataFrame) -> DataFrame:
    """One row per month and rider type of the monthly statistics, without the inner arrays.

    Takes the full statistics (``member_usage``) or the brief without bike
    and station arrays (``usage_details``); the flattened rows are the same,
    and the brief needs no station dimension.
    """
    column = "member_usage" if "member_usage" in monthly.columns else "usage_details"
    return monthly.select("year_month", F.inline(column)).select(
        "year_month", "member_type", "total_rides", "max_duration", "avg_duration")


def usage_units(flat: DataFrame) -> DataFrame:
    """Chart units: the month's first day, rides in hundreds of thousands, mean minutes.

    The mean is read from its ``HH:MM:SS`` text, so a duration that wrapped
    at 24 hours stays wrapped.
    """
    return flat.select(
        F.to_date("year_month", "yyyy-MM").alias("month"),
        "member_type",
        (F.col("total_rides") / F.lit(100_000.0)).alias("total_rides_100k"),
        minutes_from_clock_text("avg_duration").alias("avg_duration_minutes"))


def _month_pivot(units: DataFrame, value: str) -> DataFrame:
    return (units.groupBy("month").pivot("member_type", list(RIDER_TYPES))
            .agg(F.first(value)).orderBy("month"))


def monthly_rides_pivot(units: DataFrame) -> DataFrame:
    """Month by rider type; rides in hundreds of thousands."""
    return _month_pivot(units, "total_rides_100k")


def monthly_duration_pivot(units: DataFrame) -> DataFrame:
    """Month by rider type; mean duration in minutes, null where a type had no trips."""
    return _month_pivot(units, "avg_duration_minutes")


def member_share(trips: DataFrame) -> DataFrame:
    """Rides and percentage per known rider type, largest first; unknown types are left out."""
    counts = (trips.where(F.col("member_type").isNotNull())
              .groupBy("member_type").agg(F.count(F.lit(1)).alias("rides")))
    total = F.sum("rides").over(Window.partitionBy())
    return (counts.select("member_type", "rides", (F.lit(100.0) * F.col("rides") / total).alias("percent"))
            .orderBy(F.col("rides").desc(), "member_type"))


def bike_type_crosstab(trips: DataFrame) -> DataFrame:
    """Rides per known rider type and bike type; a missing combination is null."""
    return (trips.where(F.col("member_type").isNotNull() & F.col("rideable_type").isin(*BIKE_TYPES))
            .groupBy("member_type").pivot("rideable_type", list(BIKE_TYPES))
            .agg(F.count(F.lit(1))).orderBy("member_type"))


def station_crosstab(trips: DataFrame) -> DataFrame:
    """Rides per start station by ``casual`` and ``member``, zeros filled, with a ``Total``."""
    counts = (trips.where(F.col("start_station_name").isNotNull() & F.col("member_type").isin("casual", "member"))
              .groupBy("start_station_name").pivot("member_type", ["casual", "member"])
              .agg(F.count(F.lit(1))).fillna(0, ["casual", "member"]))
    return counts.select("start_station_name", "casual", "member",
                         (F.col("casual") + F.col("member")).alias("Total"))


def top_start_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most casual and member rides; ties by name.

    Spark plans the sort and limit as a top-k that keeps ``k`` rows per task.
    """
    return (station_crosstab(trips)
            .orderBy(F.col("Total").desc(), F.col("start_station_name").asc())
            .limit(k).drop("Total"))


def rider_counts(trips: DataFrame) -> DataFrame:
    """Total, casual and member rides in one row."""
    return trips.agg(F.count(F.lit(1)).alias("total_rides"),
                     F.count_if(F.col("member_type") == "casual").alias("casual_riders"),
                     F.count_if(F.col("member_type") == "member").alias("member_riders"))


def mean_duration_by_member(trips: DataFrame) -> DataFrame:
    """Rides and mean minutes per known rider type.

    Minutes are whole seconds over 60, so the mean is taken exactly: the
    seconds are recovered and summed as whole numbers, and the sum is
    divided once. The result does not depend on the order rows are added.
    """
    minutes = F.col("trip_duration_minutes")
    whole_seconds = F.round(minutes * 60).cast("long")
    return (trips.where(F.col("member_type").isNotNull()).groupBy("member_type")
            .agg(F.count(F.lit(1)).alias("rides"), F.sum(whole_seconds).alias("_seconds"),
                 F.count(minutes).alias("_n"))
            .select("member_type", "rides", (F.col("_seconds") / F.col("_n") / 60).alias("mean_minutes"))
            .orderBy("member_type"))


def duration_by_member(trips: DataFrame) -> DataFrame:
    """Rides, mean minutes and mean ``HH:MM:SS`` per known rider type, from whole-second durations.

    The mean is taken over non-null ``trip_duration_seconds``; the text is
    that mean rounded to whole seconds, as published duration figures are
    written.
    """
    secs = F.col("trip_duration_seconds")
    return (trips.where(F.col("member_type").isNotNull()).groupBy("member_type")
            .agg(F.count(F.lit(1)).alias("rides"), F.sum(secs).alias("_sum"), F.count(secs).alias("_n"))
            .select("member_type", "rides", (F.col("_sum") / F.col("_n") / 60).alias("mean_minutes"),
                    clock_text(rounded_mean("_sum", "_n")).alias("mean_duration"))
            .orderBy("member_type"))
