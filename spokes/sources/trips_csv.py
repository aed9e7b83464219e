"""Monthly trip files: CSV with a header and the 13 declared fields."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.schemas import RAW_TRIP_FIELDS
from spokes.sources.exports import QUOTED_EMPTY_MARKER, restore_empty_strings

#: How trip files quote text and print times.
TRIP_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


#: How trip files are read, in one go or as a stream: by their header, failing on any value that doesn't parse.
TRIP_READ_OPTIONS = {
    **TRIP_CSV_OPTIONS,
    "emptyValue": QUOTED_EMPTY_MARKER,
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def require_not_null(df: DataFrame, columns: list[str], what: str) -> DataFrame:
    """Fails the job when any of ``columns`` is null in a row; otherwise passes rows through.

    The check is a filter, so it runs whichever columns are read later.
    """
    passes = F.lit(True)
    for name in columns:
        fault = F.raise_error(F.lit(f"{what}: required field {name} is null")).cast("boolean")
        passes = F.when(F.col(name).isNull(), fault).otherwise(passes)
    return df.where(passes)


def files_with_quoted_breaks(spark: SparkSession, path: str | list[str]) -> dict[str, bool]:
    """Whether each text file under ``path`` may hold a line break inside quotes, by the file's address.

    Quotes inside a field are doubled, so only a field that goes on in the
    next line leaves a line with an odd number of them. The lines are read in
    splits and counted per file; one row a file comes back.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(F.max(quotes % 2 == 1).alias("open"))
    return {row.file: row.open for row in lines.collect()}


def read_trips_csv(spark: SparkSession, path: str | list[str], multi_line: bool | None = None) -> DataFrame:
    """Loads monthly trip files into one typed raw trip table.

    ``path`` is a folder, file or glob of CSV files, or a list of them. Every file must carry a
    header naming the 13 declared fields. An unparsable value or a null
    ``ride_id`` fails the whole load instead of being skipped. Each row gets
    ``source_file``, the name of the file it came from. An empty field is
    null; a quoted empty field (``""``) is an empty string. Values of columns that a
    query doesn't read aren't parsed; load the files into a table to check all.

    A file whose quoted fields hold line breaks has to be read by one task,
    while others are split among many. By default the files are looked
    through first to tell which is which; ``multi_line`` says so for all.
    """
    if multi_line is None:
        broken = files_with_quoted_breaks(spark, path)
        multi_line = any(broken.values())
        if multi_line and not all(broken.values()):
            parts = [[unquote(file) for file, is_broken in broken.items() if is_broken == side] for side in (True, False)]
            return read_trips_csv(spark, parts[0], True).unionByName(read_trips_csv(spark, parts[1], False))
    raw = (spark.read.schema(RAW_TRIP_FIELDS)
           .options(**TRIP_READ_OPTIONS)
           .option("multiLine", "true" if multi_line else "false")
           .csv(path))
    rows = restore_empty_strings(raw).select("*", F.col("_metadata.file_name").alias("source_file"))
    return require_not_null(rows, ["ride_id"], "trip file")
