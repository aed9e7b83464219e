"""Station identifiers: coordinate keys, id clean-up and stable station uuids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _milli_degrees(c: Column) -> Column:
    # round() on a double rounds half away from zero; the cast to long drops
    # the ".0" a double would print with.
    return F.abs(F.round(c * 1000)).cast("long").cast("string")


def coordinate_key(lat: Column | str, lng: Column | str) -> Column:
    """A station key made from a position.

    The digits of ``abs(round(lat × 1000))`` followed by those of
    ``abs(round(lng × 1000))``, with no sign or separator: (41.9, -87.63)
    gives ``4190087630``. Null when either coordinate is null.
    """
    return F.concat(_milli_degrees(_col(lat)), _milli_degrees(_col(lng)))


def strip_id_suffix(station_id: Column | str) -> Column:
    """Removes one trailing ``.0`` that some months add to numeric ids."""
    station_id = _col(station_id)
    return (F.when(station_id.endswith(".0"), station_id.substr(F.lit(1), F.length(station_id) - 2))
            .otherwise(station_id))


def station_uuid(identity: Column | str) -> Column:
    """A uuid-shaped, repeatable id: the MD5 of ``identity`` laid out 8-4-4-4-12."""
    digest = F.md5(_col(identity))
    return F.concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        digest.substr(13, 4),
        digest.substr(17, 4),
        digest.substr(21, 12),
    )
