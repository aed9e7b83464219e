"""Where riders go: trips between each pair of stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.operators.clean import positive_trips


def station_flows(trips: DataFrame) -> DataFrame:
    """One row per start and end station name: rides by rider type, mean minutes, share of the start and the flow back.

    Trips without both names are left out, and names compare exactly. The
    trips are summed once; shares and opposite directions come from the sums,
    where a station has at most one row for each other station.
    """
    start, end = F.col("start_station_name"), F.col("end_station_name")

    def rides_of(member_type: str):
        return F.count(F.when(F.col("member_type") == member_type, 1))

    flows = (positive_trips(trips).where(start.isNotNull() & end.isNotNull())
             .groupBy("start_station_name", "end_station_name")
             .agg(F.count("*").alias("rides"), rides_of("member").alias("member_rides"), rides_of("casual").alias("casual_rides"),
                  F.sum("trip_duration_seconds").alias("seconds")))
    same_start = Window.partitionBy("start_station_name")
    both_ways = Window.partitionBy(F.least(start, end), F.greatest(start, end))
    return flows.select(
        "start_station_name", "end_station_name", "rides", "member_rides", "casual_rides",
        (F.col("seconds").cast("double") / 60 / F.col("rides")).alias("mean_minutes"),
        (F.col("rides") / F.sum("rides").over(same_start)).alias("start_share"),
        F.when(start == end, F.col("rides")).otherwise(F.sum("rides").over(both_ways) - F.col("rides")).alias("return_rides"))
