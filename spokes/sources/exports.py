"""Writing results as CSV or JSON, and reusing a finished result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.sources.tables import latest_version, new_version_path

#: CSV that round-trips text exactly: quotes doubled, nothing trimmed, a null
#: is an empty field and an empty string is a quoted empty field (Spark's
#: default for both writing and reading).
VERBATIM_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def nested_as_json(df: DataFrame) -> DataFrame:
    """Replaces array, map and struct columns by their JSON text, nulls kept."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(field.name), {"ignoreNullFields": "false"}).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str) -> None:
    """Writes CSV part files with a header to the new path ``path``; nested columns become JSON text.

    The header is written even when there are no rows. Row order follows
    the DataFrame: sort it before calling when order matters. The write
    fails if ``path`` exists.
    """
    nested_as_json(df).write.mode("errorifexists").options(**VERBATIM_CSV).csv(path)


#: What a quoted empty field reads as before it is turned back into "".
#: Spark would otherwise read it as null, like an unquoted empty field.
QUOTED_EMPTY_MARKER = "\u0000empty\u0000"


def restore_empty_strings(df: DataFrame) -> DataFrame:
    """Turns :data:`QUOTED_EMPTY_MARKER` back into empty strings in every text column."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == QUOTED_EMPTY_MARKER, F.lit("")).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads CSV written by :func:`export_csv` back with ``schema``; ``""`` stays distinct from null."""
    return restore_empty_strings(
        spark.read.schema(schema)
        .options(**VERBATIM_CSV)
        .option("emptyValue", QUOTED_EMPTY_MARKER)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path))


def export_json(df: DataFrame, path: str) -> None:
    """Writes JSON Lines to the new path ``path``, one object per row, null fields written as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def cached_result(spark: SparkSession, root: str, build: Callable[[], DataFrame],
                  write: Callable[[DataFrame, str], None],
                  read: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    """Returns the saved result under ``root``, computing and saving it first if needed.

    A result counts as saved only when its write finished (``_SUCCESS``
    exists). Without one, the result is built and written as a new version
    folder under ``root``; a partial earlier write is left alone and never
    read.
    """
    path = latest_version(spark, root)
    if path is None:
        path = new_version_path(root)
        write(build(), path)
    return read(spark, path)
