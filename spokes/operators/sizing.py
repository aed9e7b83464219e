"""Broadcasting a join side only after its size has been checked."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

#: Lookup tables up to this size are shipped to every executor.
BROADCAST_MAX_BYTES = 64 << 20


def table_bytes(df: DataFrame) -> int:
    """About how many bytes the rows of ``df`` take in memory, in one ordinary aggregate.

    Every field counts 8 bytes, and texts also their own length; a nested
    value counts as long as its JSON text.
    """
    widths = []
    for field in df.schema.fields:
        column = df[f"`{field.name}`"]
        if isinstance(field.dataType, (StringType, BinaryType)):
            widths.append(F.coalesce(F.octet_length(column), F.lit(0)))
        elif hasattr(field.dataType, "fields") or hasattr(field.dataType, "elementType") or hasattr(field.dataType, "keyType"):
            widths.append(F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0)))
    size = reduce(add, widths, F.lit(8 * len(df.columns) + 8))
    return df.agg(F.sum(size.cast("long"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its rows take at most ``max_bytes``, else ``df`` unchanged.

    ``max_bytes`` defaults to :data:`BROADCAST_MAX_BYTES`. Measuring runs one
    aggregate over ``df``, so pass a lookup that is cheap to read (a written
    stage table or a checkpoint). Beyond the limit the join falls back to a
    shuffle join, where adaptive execution still splits skewed partitions.
    """
    limit = BROADCAST_MAX_BYTES if max_bytes is None else max_bytes
    return F.broadcast(df) if table_bytes(df) <= limit else df
