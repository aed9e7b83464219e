"""How many bikes are out at once, hour by hour.

Bikes taken and returned at an instant give one change of the number that is
out. Each hour is summed up on its own: its total change, its highest running
change and the time spent. What is out when an hour begins is then the sum of
all changes before it, so a trip over many hours costs two rows and not one
for each hour, and only one row an hour is ever put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.operators.clean import positive_trips

HOUR_MICROS = 3_600_000_000
KINDS = ("bikes", "member", "casual")


def bikes_in_use(trips: DataFrame) -> DataFrame:
    """One row per clock hour in which a bike is out, over cleaned trips with a positive duration.

    ``hour_start, trips_started, peak_bikes`` (the most out at one instant),
    ``mean_bikes`` (time spent by all trips within the hour, in hours) and the
    same for trips of members and of casual riders. A bike is out from
    ``started_at`` until just before ``ended_at``.
    """
    def rider(kind: str):
        return F.col("member_type").eqNullSafe(kind).cast("long")

    def move(at: str, sign: int):
        return F.struct(F.col(at).alias("at"), F.lit(max(0, sign)).alias("started"), F.lit(sign).cast("long").alias("bikes"),
                        (sign * rider("member")).alias("member"), (sign * rider("casual")).alias("casual"))

    moves = positive_trips(trips).select(F.inline(F.array(move("started_at", 1), move("ended_at", -1))))
    instants = (moves.groupBy(F.date_trunc("hour", "at").cast("timestamp_ntz").alias("hour"), "at")
                .agg(*(F.sum(c).alias(c) for c in ("started", *KINDS))))
    rest = HOUR_MICROS - F.minute("at") * F.lit(60_000_000).cast("long") - (F.date_part(F.lit("SECOND"), "at") * 1_000_000).cast("long")
    running = F.sum("bikes").over(Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    hours = instants.withColumns({"running": running, "rest": rest}).groupBy("hour").agg(
        F.sum("started").alias("started"), F.max("running").alias("highest"), F.min("at").alias("first"),
        *(F.sum(c).alias(c) for c in KINDS), *(F.sum(F.col(c) * F.col("rest")).alias(f"{c}_micros") for c in KINDS))
    # one row an hour: a century has fewer than a million
    in_order = Window.orderBy("hour")
    before = {f"{c}_before": F.coalesce(F.sum(c).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) for c in KINDS}
    hours = hours.withColumns({**before, "next": F.lead("hour").over(in_order)})
    one_hour = F.expr("interval 1 hour")
    still_out = F.col("bikes_before") + F.col("bikes") > 0
    every = hours.withColumn("hour_start", F.explode(
        F.when(still_out, F.sequence("hour", F.col("next") - one_hour, one_hour)).otherwise(F.array("hour"))))
    busy = F.col("hour_start") == F.col("hour")  # in other hours no bike is taken or returned

    def mean(kind: str):
        out = F.col(f"{kind}_before")
        return F.when(busy, (out * HOUR_MICROS + F.col(f"{kind}_micros")) / HOUR_MICROS).otherwise((out + F.col(kind)).cast("double"))

    # what was out before counts unless the hour's first change comes at its very start
    highest = F.greatest("highest", F.when(F.col("first") > F.col("hour"), 0))
    return every.select(
        "hour_start", F.when(busy, F.col("started")).otherwise(0).alias("trips_started"),
        (F.col("bikes_before") + F.when(busy, highest).otherwise(F.col("bikes"))).alias("peak_bikes"),
        mean("bikes").alias("mean_bikes"), mean("member").alias("member_bikes"), mean("casual").alias("casual_bikes")).where("peak_bikes > 0")
