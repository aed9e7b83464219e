"""Groups the names that a station has had, told by the ids they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions import strip_id_suffix
from spokes.operators.components import connected_components
from spokes.operators.sizing import broadcast_if_small
from spokes.operators.stations import station_id_counts
from spokes.session import checkpointed


def station_aliases(trips: DataFrame) -> DataFrame:
    """The group of each station name of raw ``trips``: ``station_name, group_name, group_size, group_ids, trip_ends``.

    A trip end with a name and an id links the two; an id counts without one
    trailing ``.0``. Names are one group when a chain of links joins them,
    and the smallest stands for the group. Names and ids compare exactly.

    Trips are counted per name and id first, so the graph has a link for
    each pair that occurs, however many trips a station has.
    """
    counts = station_id_counts(trips).where("station_name is not null").select(
        "station_name", strip_id_suffix(F.col("station_id")).alias("station_id"), "rides", F.concat(F.lit("name "), "station_name").alias("node"))
    counts = checkpointed(counts)
    links = counts.where("station_id is not null").select(F.col("node").alias("a"), F.concat(F.lit("id "), "station_id").alias("b"))
    named = counts.join(broadcast_if_small(connected_components(links)), "node", "left").withColumn("group", F.coalesce("root", "node"))
    ids = F.array_sort(F.collect_set("station_id"))
    groups = named.groupBy("group").agg(
        F.min("station_name").alias("group_name"), F.count_distinct("station_name").alias("group_size"),
        F.when(F.size(ids) > 0, F.array_join(ids, ", ")).alias("group_ids"))
    names = named.groupBy("station_name", "group").agg(F.sum("rides").alias("trip_ends"))
    return names.join(groups, "group").select("station_name", "group_name", "group_size", "group_ids", "trip_ends")
