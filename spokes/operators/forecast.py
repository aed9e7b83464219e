"""Forecasts how many trips start at each station in each of the next twelve months.

The forecast is a station's share of all trips times what the whole network
can expect of the month. Most stations have few trips a month, so their own
seasons are mostly chance; the network's season and growth are not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.operators.clean import positive_trips
from spokes.session import checkpointed

#: How much a year counts beside the one after it.
OLDER_YEAR = 0.5
#: The network is taken to halve or double within a year at most.
MAX_GROWTH = 2.0


def network_forecast(totals: dict[int, int], first: int) -> list[float]:
    """Trips of the whole network expected in the twelve months from ``first`` on.

    ``totals`` has the trips of earlier months; months are numbered through
    the years. Each earlier year's month is carried forward by the growth of
    the last year over the one before it. Calendar months never seen take the
    mean of the others.
    """
    both = [m for m in range(first - 12, first) if m in totals and m - 12 in totals]
    growth = sum(totals[m] for m in both) / sum(totals[m - 12] for m in both) if both else 1.0
    growth = min(MAX_GROWTH, max(1 / MAX_GROWTH, growth))
    expected = []
    for month in range(first, first + 12):
        years = [((month - m) // 12, n) for m, n in totals.items() if (month - m) % 12 == 0]
        weight = sum(OLDER_YEAR**age for age, _ in years)
        expected.append(sum(OLDER_YEAR**age * n * growth**age for age, n in years) / weight if years else None)
    known = [e for e in expected if e is not None]
    return [sum(known) / len(known) if e is None else e for e in expected] if known else [0.0] * 12


def station_ride_forecast(trips: DataFrame, since: dt.datetime) -> DataFrame:
    """``station_name, year_month, expected_rides, rides, rides_year_before`` for the twelve months from ``since`` on.

    ``trips`` are cleaned, and ``since`` is the start of a month. Only trips
    before it shape ``expected_rides``, and only stations with such a trip are
    listed, each with every month. ``rides`` are the trips that then started.
    """
    if since != dt.datetime(since.year, since.month, 1):
        raise ValueError("since must be the start of a month")
    first = since.year * 12 + since.month - 1
    counts = checkpointed(positive_trips(trips).where("start_station_name is not null")
                          .groupBy(F.col("start_station_name").alias("station_name"), (F.year("started_at") * 12 + F.month("started_at") - 1).alias("month"))
                          .agg(F.count("*").alias("rides")))
    earlier = F.col("month") < first
    weighted = F.sum(F.when(earlier, F.col("rides") * F.pow(F.lit(OLDER_YEAR), F.floor((first - 1 - F.col("month")) / 12))))
    totals = {row.month: row.rides for row in counts.where(earlier).groupBy("month").agg(F.sum("rides").alias("rides")).collect()}
    everywhere = sum(n * OLDER_YEAR ** ((first - 1 - m) // 12) for m, n in totals.items()) or 1.0
    months = F.array(*(F.struct(F.lit(first + i).alias("month"), F.lit(f"{(first + i) // 12:04d}-{(first + i) % 12 + 1:02d}").alias("year_month"), F.lit(n).alias("network"))
                       for i, n in enumerate(network_forecast(totals, first))))
    recent = F.map_from_entries(F.collect_list(F.when(F.col("month").between(first - 12, first + 11), F.struct("month", "rides"))))
    stations = counts.groupBy("station_name").agg(weighted.alias("weight"), recent.alias("recent")).where("weight is not null")

    def rides_of(month):
        return F.coalesce(F.try_element_at("recent", month), F.lit(0).cast("long"))

    return stations.select("station_name", "weight", "recent", F.inline(months)).select(
        "station_name", "year_month", (F.col("weight") / everywhere * F.col("network")).alias("expected_rides"),
        rides_of(F.col("month")).alias("rides"), rides_of(F.col("month") - 12).alias("rides_year_before"))
