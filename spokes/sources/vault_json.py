"""Exported vault listings: JSON arrays of objects, or JSON Lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.schemas import VAULT_ITEMS, VAULT_USERS, VAULTS
from spokes.sources.trips_csv import require_not_null

#: Keys an item listing must have for the audit to work.
REQUIRED_ITEM_KEYS = ["id", "title", "updated_at", "last_edited_by", "vault_id"]


def read_json_records(spark: SparkSession, path: str, schema: T.StructType,
                      json_lines: bool = False) -> DataFrame:
    """Reads JSON records with an explicit schema; malformed JSON fails the read.

    A file holding one JSON array is read as one record per element. JSON
    Lines files (``json_lines=True``) split across tasks, and so do arrays
    with whole objects on each line; any other array is one task per file.
    Keys not in the schema are ignored; missing keys read as null.
    """
    if not json_lines:
        lines = spark.read.text(path)
        if _whole_objects_on_lines(lines):
            records = F.from_json(_elements(), T.ArrayType(schema), {"mode": "FAILFAST"})
            return lines.select(F.inline(records))
    return (spark.read.schema(schema)
            .option("multiLine", "false" if json_lines else "true")
            .option("mode", "FAILFAST")
            .json(path))


def _inside() -> Column:
    """The objects of a line, without the array's bracket or comma around them."""
    return F.regexp_replace(F.regexp_replace("value", r"^\s*[\[,]?\s*", ""), r"\s*[,\]]?\s*$", "")


def _elements() -> Column:
    """The objects of a line as an array of their own."""
    return F.concat(F.lit("["), _inside(), F.lit("]"))


def _whole_objects_on_lines(lines: DataFrame) -> bool:
    """Whether each file is one complete array whose objects don't go over line ends."""
    value, inside = F.col("value"), _inside()
    filled = inside != ""
    whole = inside.startswith("{") & inside.endswith("}") & F.from_json(_elements(), "array<string>").isNotNull()
    files = lines.groupBy(F.col("_metadata.file_path")).agg(
        F.count_if(filled & ~whole).alias("broken"),
        F.count_if(value.rlike(r"^\s*\[")).alias("opened"), F.count_if(value.rlike(r"\]\s*$")).alias("closed"),
        F.count_if(filled).alias("filled"),
        (F.count_if(value.rlike(r"^\s*,")) + F.count_if(value.rlike(r",\s*$"))).alias("commas"))
    right = "broken = 0 and opened = 1 and closed = 1 and commas = greatest(filled - 1, 0)"
    return files.where(f"not ({right})").isEmpty()


def read_vaults(spark: SparkSession, path: str, json_lines: bool = False) -> DataFrame:
    return require_not_null(read_json_records(spark, path, VAULTS, json_lines), ["id"], "vault listing")


def read_users(spark: SparkSession, path: str, json_lines: bool = False) -> DataFrame:
    return require_not_null(read_json_records(spark, path, VAULT_USERS, json_lines), ["id"], "user listing")


def read_items(spark: SparkSession, path: str, json_lines: bool = False) -> DataFrame:
    """Item listing flattened for the audit; fails when a required key is missing or null."""
    items = read_json_records(spark, path, VAULT_ITEMS, json_lines)
    flat = items.select(
        "id", "title", "version",
        F.col("vault.id").alias("vault_id"),
        F.col("vault.name").alias("vault_name"),
        "category", "last_edited_by", "created_at", "updated_at",
    )
    return require_not_null(flat, REQUIRED_ITEM_KEYS, "item listing")
