"""How many bikes each station needs at the start of a day so that it never runs out.

Departures and arrivals of an instant give one change of the station's stock.
The lowest running stock of a day is found in two steps, within each hour and
then over the hours, because the sum and the lowest running sum of neighbouring
spans give those of both together. The busiest station-day is so spread over
its hours, and no task sorts more than an hour of one station at a time. The
number of tasks grows with the trips, so that none needs more memory for more trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.operators.clean import positive_trips

#: Trips whose departures and arrivals one task handles, on average.
TRIPS_PER_TASK = 100_000


def daily_bike_balance(trips: DataFrame) -> DataFrame:
    """Bikes leaving, arriving and needed per station and day, over cleaned trips with a positive duration.

    A trip leaves ``start_station_name`` at ``started_at`` and arrives at
    ``end_station_name`` at ``ended_at``, each on its own date; unnamed ends
    count nowhere. ``bikes_needed`` must stand there at midnight so that
    every departure finds a bike. Arrivals come before departures of the
    same instant.
    """
    tasks = 1 + trips.count() // TRIPS_PER_TASK
    moves = positive_trips(trips).select(F.inline(F.array(
        F.struct(F.col("start_station_name").alias("station_name"), F.col("started_at").alias("at"), F.lit(1).alias("departures"), F.lit(0).alias("arrivals")),
        F.struct(F.col("end_station_name").alias("station_name"), F.col("ended_at").alias("at"), F.lit(0).alias("departures"), F.lit(1).alias("arrivals")))))
    moves = moves.where("station_name is not null").withColumn("hour", F.date_trunc("hour", "at").cast("timestamp_ntz"))
    change = F.col("arrivals") - F.col("departures")
    # dealt by station and hour once, for the instants, their running sums and the hours
    instants = moves.repartition(tasks, "station_name", "hour").groupBy("station_name", "hour", "at").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    so_far = F.sum(change).over(Window.partitionBy("station_name", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    hours = instants.withColumn("stock", so_far).groupBy("station_name", "hour").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"), F.min("stock").alias("lowest"))
    hours = hours.withColumn("ride_date", F.col("hour").cast("date")).repartition(tasks, "station_name", "ride_date")
    earlier = Window.partitionBy("station_name", "ride_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    at_hour = hours.withColumn("before", F.coalesce(F.sum(change).over(earlier), F.lit(0)))
    return at_hour.groupBy("station_name", "ride_date").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"), F.sum(change).alias("net_change"),
        F.greatest(F.lit(0), -F.min(F.col("before") + F.col("lowest"))).alias("bikes_needed"))
