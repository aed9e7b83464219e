"""Duration distributions and profiles of the trip sample.

All of these run as aggregates over the whole input. Where a statistic needs
a scalar first (the range of a histogram, the bandwidth of a density), that
scalar is computed by one aggregate and used as a literal in the next pass;
nothing but those few numbers reaches the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.operators.sizing import broadcast_if_small
from spokes.session import checkpointed, work_dir
from spokes.sources.tables import write_table

MINUTES = "trip_duration_minutes"


def _values(trips: DataFrame, column: str) -> DataFrame:
    return trips.select(F.col(column).alias("v")).where(F.col("v").isNotNull())


def duration_histogram(trips: DataFrame, bins: int = 50, column: str = MINUTES) -> DataFrame:
    """Equal-width bins of a duration column: ``bin, lower, upper, rides, density``.

    The range is [min, max], widened by 0.5 each way when they are equal.
    A value falls in the bin with ``lower <= value < upper``; the last bin
    also holds the maximum. Empty bins are listed with 0 rides; densities
    times the bin width sum to 1. No rows when there are no values.
    """
    spark = trips.sparkSession
    values = _values(trips, column)
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "bin int, lower double, upper double, rides bigint, density double"
    if not stats["n"]:
        return spark.createDataFrame([], schema)
    lo, hi, n = float(stats["lo"]), float(stats["hi"]), int(stats["n"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    # Same bin rule as the bounds below: lower = lo + (i - 1) * width.
    raw_bin = F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1

    def lower_of(b):
        return F.lit(lo) + (b - 1) * F.lit(width)

    fixed = (F.when(F.col("v") >= F.lit(hi), F.lit(bins))
             .when(F.col("v") < lower_of(raw_bin), raw_bin - 1)
             .when(F.col("v") >= lower_of(raw_bin + 1), raw_bin + 1)
             .otherwise(raw_bin))
    counts = values.groupBy(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).alias("bin")).agg(
        F.count(F.lit(1)).alias("rides"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(F.broadcast(counts), "bin", "left")
            .select("bin",
                    lower_of(F.col("bin")).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce("rides", F.lit(0)).cast("long").alias("rides"))
            .select("*", (F.col("rides") / (F.lit(float(n)) * F.lit(width))).alias("density"))
            .orderBy("bin"))


def duration_box_stats(trips: DataFrame, by: str, column: str = MINUTES) -> DataFrame:
    """Box-plot statistics of a duration column per value of ``by``.

    ``n, q1, median, q3`` (exact percentiles, linear interpolation),
    ``lower_whisker`` / ``upper_whisker`` (the furthest values within 1.5 IQR
    of the box) and ``outliers`` (values beyond the whiskers). Groups with a
    null key or no values are left out.

    Exact percentiles hold each group's distinct values with their counts;
    for very large groups use :func:`duration_box_stats_approx`.
    """
    values = trips.select(F.col(by).alias("g"), F.col(column).alias("v")).where(
        F.col("g").isNotNull() & F.col("v").isNotNull())
    quartiles = values.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("v", [0.25, 0.5, 0.75]).alias("q"))
    fences = quartiles.select(
        "g", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    ).select("*", (F.col("q3") - F.col("q1")).alias("iqr"))
    # One row per group, checkpointed so the percentiles are computed once for
    # the size check, the whisker pass and the result.
    fences = checkpointed(fences.select("*", (F.col("q1") - 1.5 * F.col("iqr")).alias("low_fence"),
                                        (F.col("q3") + 1.5 * F.col("iqr")).alias("high_fence")))
    # A value lies beyond a whisker exactly when it lies beyond that fence, so
    # whiskers and outliers come from the same pass over the values.
    v = F.col("v")
    beyond = (v < F.col("low_fence")) | (v > F.col("high_fence"))
    whiskers = (values.join(broadcast_if_small(fences.select("g", "low_fence", "high_fence")), "g")
                .groupBy("g").agg(
                    F.min(F.when(v >= F.col("low_fence"), v)).alias("lower_whisker"),
                    F.max(F.when(v <= F.col("high_fence"), v)).alias("upper_whisker"),
                    F.count_if(beyond).alias("outliers")))
    return (fences.join(whiskers, "g")
            .select(F.col("g").alias(by), "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                    F.col("outliers").cast("long").alias("outliers"))
            .orderBy(by))


def duration_box_stats_approx(trips: DataFrame, by: str = "member_type", accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of minutes per group over trips with a positive duration.

    ``n`` and the extremes are exact; ``q1, median, q3`` come from
    ``percentile_approx`` and are within ``n / accuracy`` ranks of exact.
    Memory per group is bounded by ``accuracy``, not by the group's size.
    """
    minutes = F.col("trip_duration_seconds") / 60
    values = (trips.where(F.col("trip_duration_seconds") > 0).where(F.col(by).isNotNull())
              .select(F.col(by).alias("g"), minutes.alias("v")))
    return (values.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("min_minutes"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.max("v").alias("max_minutes"))
        .select(F.col("g").alias(by), "n", "min_minutes", F.col("q")[0].alias("q1"),
                F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max_minutes")
        .orderBy(by))


def duration_density(trips: DataFrame, points: int = 1000, column: str = MINUTES) -> DataFrame:
    """Gaussian kernel density of a duration column on an evenly spaced grid.

    Bandwidth: the sample standard deviation times ``n^(-1/5)``. The grid
    runs from half the range below the minimum to half above the maximum.
    No rows unless there are two or more distinct values.

    Values are first counted per distinct value; each task then adds its
    values' kernels on the whole grid with numpy, and the per-task grids are
    summed by point. Work grows with the distinct values times the grid, and
    only ``points`` rows per task are shuffled.
    """
    spark = trips.sparkSession
    values = _values(trips, column)
    schema = "point bigint, x double, density double"
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
                       F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = int(stats["n"] or 0)
    if n < 2 or stats["lo"] == stats["hi"]:
        return spark.createDataFrame([], schema)
    lo, hi, sd = float(stats["lo"]), float(stats["hi"]), float(stats["sd"])
    h = sd * n ** (-1 / 5)
    span = hi - lo
    grid = np.linspace(lo - span / 2, hi + span / 2, points)
    scale = 1.0 / (n * h * math.sqrt(2 * math.pi))

    def kernel_sums(batches):
        total = np.zeros(points)
        for pdf in batches:
            v = pdf["v"].to_numpy(dtype=float)
            w = pdf["c"].to_numpy(dtype=float)
            for start in range(0, len(v), 2048):
                z = (grid[None, :] - v[start:start + 2048, None]) / h
                total += (w[start:start + 2048, None] * np.exp(-0.5 * z * z)).sum(axis=0)
        yield pd.DataFrame({"point": np.arange(points, dtype="int64"), "s": total})

    distinct = values.groupBy("v").agg(F.count(F.lit(1)).cast("double").alias("c"))
    sums = distinct.mapInPandas(kernel_sums, "point long, s double").groupBy("point").agg(F.sum("s").alias("s"))
    step = (grid[-1] - grid[0]) / (points - 1)
    return sums.select(
        "point",
        F.when(F.col("point") == points - 1, F.lit(float(grid[-1])))
        .otherwise(F.lit(float(grid[0])) + F.col("point") * F.lit(step)).alias("x"),
        (F.col("s") * F.lit(scale)).alias("density")).orderBy("point")


def trip_overview(trips: DataFrame) -> DataFrame:
    """One row: rides, min / mean / max minutes (two decimals), top start station, first and last start.

    Trips are first aggregated per start station (combined map-side), then
    those per-station rows are aggregated once more, so the busiest station
    falls out of the same pass without a join.
    """
    per_station = trips.groupBy("start_station_name").agg(
        F.count(F.lit(1)).alias("rides"), F.min(MINUTES).alias("lo"), F.max(MINUTES).alias("hi"),
        F.sum(MINUTES).alias("total"), F.count(MINUTES).alias("n"),
        F.min("started_at").alias("first"), F.max("started_at").alias("last"))
    named = F.col("start_station_name").isNotNull()
    # Busiest station: most rides, then the smallest name.
    rank_key = F.struct((-F.col("rides")).alias("r"), F.col("start_station_name").alias("s"))
    top = F.min_by(F.when(named, F.struct(F.col("start_station_name").alias("name"), F.col("rides").alias("rides"))),
                   F.when(named, rank_key))

    def two(c):
        # Two decimals, halves to even, as numpy rounds.
        return F.rint(c * 100) / 100

    return per_station.agg(
        F.coalesce(F.sum("rides"), F.lit(0)).cast("long").alias("total_rides"),
        two(F.min("lo")).alias("min_minutes"),
        two(F.sum("total") / F.sum("n")).alias("mean_minutes"),
        two(F.max("hi")).alias("max_minutes"),
        top.alias("top"),
        F.min("first").alias("first_trip"),
        F.max("last").alias("last_trip"),
    ).select("total_rides", "min_minutes", "mean_minutes", "max_minutes",
             F.col("top.name").alias("top_start_station"), F.col("top.rides").alias("top_start_station_rides"),
             "first_trip", "last_trip")


def exact_quartiles(values: DataFrame) -> DataFrame:
    """``(column, q25, q50, q75)`` of ``values(column, value)``, interpolated between neighbours as pandas does.

    Different values are counted, then sorted across tasks. Each task ranks its
    own part from the sizes of the parts before it, so no column has to fit
    into one task.
    """
    counted = values.where("value is not null").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    ranged = write_table(counted.orderBy("column", "value").withColumn("part", F.spark_partition_id()),
                         work_dir(values.sparkSession, "exact_quartiles"))
    earlier = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("column", "part").agg(F.sum("n").alias("size")).select(
        "column", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
        F.sum("size").over(Window.partitionBy("column")).alias("total"))
    within = Window.partitionBy("column", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each column and task: always small enough to broadcast
    ranked = ranged.join(F.broadcast(parts), ["column", "part"]).withColumn(
        "rank", F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0)))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("rank") <= rank) & (rank < F.col("rank") + F.col("n")), F.col("value")))

    picks = []
    for share, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        place = (F.col("total") - 1) * share
        low, high = at(F.floor(place)), at(F.ceil(place))
        picks.append((low + (high - low) * F.max(place - F.floor(place))).alias(name))
    return ranked.groupBy("column").agg(*picks)


def describe_trips(trips: DataFrame) -> DataFrame:
    """A profile of every column, one row per column and statistic: ``column, statistic, value``.

    Numbers and times get count, mean, standard deviation (numbers only),
    min, exact 25%, 50% and 75%, and max. Text and flags get count,
    distinct, top (most frequent value, ties by smallest) and its frequency.
    Values are text so every statistic fits one column.
    """
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    times = (T.TimestampType, T.TimestampNTZType, T.DateType)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    stats, measures = [], []
    text_cols = []
    for field in trips.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, numeric):
            stats += [(field.name, "count", F.count(c)), (field.name, "mean", F.avg(c)), (field.name, "std", F.stddev_samp(c)),
                      (field.name, "min", F.min(c)), (field.name, "max", F.max(c))]
            measures.append((field, c.cast("double")))
        elif isinstance(field.dataType, times):
            micros = F.timestamp_diff("MICROSECOND", epoch, c.cast("timestamp_ntz"))
            mean = F.timestamp_add("MICROSECOND", F.avg(micros).cast("long"), epoch)
            stats += [(field.name, "count", F.count(c)), (field.name, "mean", mean), (field.name, "min", F.min(c)), (field.name, "max", F.max(c))]
            measures.append((field, micros.cast("double")))
        else:
            text_cols.append(field.name)
    spark = trips.sparkSession
    parts = []
    if stats:
        row = trips.agg(*[expr.cast("string").alias(f"s{i}") for i, (_, _, expr) in enumerate(stats)])
        entries = [F.struct(F.lit(col).alias("column"), F.lit(stat).alias("statistic"), F.col(f"s{i}").alias("value"))
                   for i, (col, stat, _) in enumerate(stats)]
        parts.append(row.select(F.inline(F.array(*entries))))
    if measures:
        cells = trips.select(F.inline(F.array(*[
            F.struct(F.lit(field.name).alias("column"), value.alias("value")) for field, value in measures])))
        timed = [field.name for field, _ in measures if isinstance(field.dataType, times)]

        def shown(q: str) -> Column:
            time = F.timestamp_add("MICROSECOND", F.col(q).cast("long"), epoch).cast("string")
            return F.when(F.col("column").isin(*timed), time).otherwise(F.col(q).cast("string")) if timed else F.col(q).cast("string")

        parts.append(exact_quartiles(cells).select("column", F.inline(F.array(*[
            F.struct(F.lit(name).alias("statistic"), shown(q).alias("value")) for name, q in (("25%", "q25"), ("50%", "q50"), ("75%", "q75"))]))))
    if text_cols:
        cells = trips.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("column"), F.col(name).cast("string").alias("value")) for name in text_cols])))
        freq = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))
        known = F.col("value").isNotNull()
        per_column = freq.groupBy("column").agg(
            F.sum(F.when(known, F.col("freq"))).alias("count"),
            F.count(F.when(known, F.lit(1))).alias("unique"),
            F.min_by(F.when(known, F.struct("value", "freq")),
                     F.when(known, F.struct((-F.col("freq")).alias("f"), F.col("value").alias("v")))).alias("top"))
        parts.append(per_column.select("column", F.inline(F.array(
            F.struct(F.lit("count").alias("statistic"), F.coalesce("count", F.lit(0)).cast("string").alias("value")),
            F.struct(F.lit("distinct").alias("statistic"), F.col("unique").cast("string").alias("value")),
            F.struct(F.lit("top").alias("statistic"), F.col("top.value").alias("value")),
            F.struct(F.lit("freq").alias("statistic"), F.col("top.freq").cast("string").alias("value"))))))
    if not parts:
        return spark.createDataFrame([], "column string, statistic string, value string")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
