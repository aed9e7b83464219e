"""Chooses the stations where advertisements reach the most trips of casual riders.

Trips are first counted by where they start, then by which stations reach that
place. Places that the same stations reach are alike for the choice, so it
reads a table whose size depends on the stations and not on the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.operators.clean import positive_trips
from spokes.operators.nearby import stations_within
from spokes.operators.riders import CASUAL
from spokes.session import checkpointed

_SITES = "site_rank int, station_name string, new_trips long, reached_share double, peak_month int"


def _month_sums() -> Column:
    return F.array(*(F.sum(F.col("months")[m]) for m in range(12))).alias("months")


def campaign_sites(trips: DataFrame, stations: DataFrame, sites: int = 10, reach_m: float = 500.0) -> DataFrame:
    """``site_rank, station_name, lat, lng, new_trips, reached_share, peak_month`` of up to ``sites`` stations.

    ``stations(station, lat, lng)`` reach the cleaned casual ``trips`` that
    start at most ``reach_m`` metres away. Each site is the station that
    reaches the most trips which no earlier site does, of equals the smallest
    name; there are fewer sites if no station reaches a further trip.
    ``reached_share`` is the share of all casual trips with a known start that
    the sites so far reach, and ``peak_month`` the calendar month with most of
    the site's new trips.
    """
    spark, stations = trips.sparkSession, checkpointed(stations)
    casual = positive_trips(trips).where((F.col("member_type") == CASUAL) & F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull())
    places = checkpointed(casual.groupBy(F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng")).agg(
        F.count("*").alias("trips"), F.array(*(F.count_if(F.month("started_at") == m) for m in range(1, 13))).alias("months")))
    total = places.agg(F.sum("trips")).first()[0]
    reach = stations_within(places, stations, reach_m).groupBy("lat", "lng").agg(F.array_sort(F.collect_set("station")).alias("stations"))
    areas = checkpointed(places.join(reach, ["lat", "lng"]).groupBy("stations").agg(_month_sums()))

    chosen: list[tuple] = []
    reached = 0
    while len(chosen) < sites:
        names = F.array(*(F.lit(row[1]) for row in chosen)).cast("array<string>")
        best = (areas.where(~F.arrays_overlap("stations", names)).select(F.explode("stations").alias("station"), "months")
                .groupBy("station").agg(_month_sums())
                .withColumn("new_trips", F.aggregate("months", F.lit(0).cast("long"), lambda a, b: a + b))
                .orderBy(F.col("new_trips").desc(), "station").first())
        if best is None:
            break
        reached += best.new_trips
        chosen.append((len(chosen) + 1, best.station, best.new_trips, reached / total, best.months.index(max(best.months)) + 1))
    found = spark.createDataFrame(chosen, _SITES)
    return (stations.join(F.broadcast(found), F.col("station") == F.col("station_name"))
            .select("site_rank", "station_name", "lat", "lng", "new_trips", "reached_share", "peak_month"))
