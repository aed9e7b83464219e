"""Learns from earlier trips how members ride, and scores later trips by it.

The model is a logistic regression over a trip's bike type, duration, season,
hour of the week and whether it ends where it began. All of these are
categories, so the earlier trips are first counted per combination. The fit
then reads one weighted row for each, which gives the same model as reading
every trip, and its size doesn't grow with the trips.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.operators.clean import positive_trips
from spokes.session import checkpointed

MEMBER, CASUAL = "member", "casual"


def _habits() -> dict[str, Column]:
    """What the model knows of a trip, each as a small number from 0; the last of each is for unknown values."""
    bikes = ("classic_bike", "electric_bike", "docked_bike")
    bike = F.coalesce(*(F.when(F.col("rideable_type") == b, i) for i, b in enumerate(bikes)), F.lit(len(bikes)))
    weekend = F.dayofweek("started_at").isin(1, 7).cast("int")
    return {
        "bike": bike,
        "duration": F.least(F.floor(2 * F.log2("trip_duration_seconds")), F.lit(40)).cast("int"),
        "month": F.month("started_at") - 1,
        "hour": F.hour("started_at") + 24 * weekend,
        "round_trip": F.coalesce((F.col("start_station_name") == F.col("end_station_name")).cast("int"), F.lit(2)),
    }


def _rider_trips(trips: DataFrame) -> DataFrame:
    return positive_trips(trips).where(F.col("member_type").isin(MEMBER, CASUAL)).withColumns(_habits())


@dataclass
class MemberHabits:
    """What speaks for a member, in log-odds."""

    base: float
    weights: dict[str, list[float]]  #: by habit and its number; numbers never met weigh nothing

    def probability(self) -> Column:
        """How likely a trip with the columns of :func:`_habits` is a member's."""
        odds = F.lit(self.base)
        for name, weights in self.weights.items():
            odds += F.coalesce(F.get(F.array(*map(F.lit, weights)), F.col(name)), F.lit(0.0))
        return 1 / (1 + F.exp(-odds))


def learn_member_habits(trips: DataFrame) -> MemberHabits:
    """Fits a model of how likely a trip is a member's on all of the cleaned ``trips``."""
    names = list(_habits())
    cells = _rider_trips(trips).groupBy(*names, (F.col("member_type") == MEMBER).cast("double").alias("is_member")).agg(F.count("*").cast("double").alias("trips"))
    encode = OneHotEncoder(inputCols=names, outputCols=[f"{n}_is" for n in names], handleInvalid="keep")
    fit = LogisticRegression(labelCol="is_member", weightCol="trips", regParam=1e-5, maxIter=50)
    encoder, _, model = Pipeline(stages=[encode, VectorAssembler(inputCols=encode.getOutputCols(), outputCol="features"), fit]).fit(checkpointed(cells)).stages
    found, weights = model.coefficients.toArray().tolist(), {}
    for name, size in zip(names, encoder.categorySizes, strict=True):
        weights[name], found = found[:size], found[size:]
    return MemberHabits(float(model.intercept), weights)


def membership_likelihood(trips: DataFrame, since: dt.datetime) -> DataFrame:
    """``ride_id, started_at, member_type, member_probability`` of each trip from ``since`` on, judged by all earlier trips.

    ``trips`` are cleaned; those without a positive duration or with another
    rider type are left out. Without earlier trips of both rider types there
    is nothing to learn, and every probability is the members' earlier share,
    or a half without any trip.
    """
    earlier, later = trips.where(F.col("started_at") < F.lit(since)), _rider_trips(trips.where(F.col("started_at") >= F.lit(since)))
    columns = ["ride_id", "started_at", "member_type"]
    seen = {row.member_type: row["count"] for row in _rider_trips(earlier).groupBy("member_type").count().collect()}
    if len(seen) < 2:
        return later.select(*columns, F.lit(float(MEMBER in seen) if seen else 0.5).alias("member_probability"))
    return later.select(*columns, learn_member_habits(earlier).probability().alias("member_probability"))
