"""Readers and writers: trip files, vault listings, Parquet stage tables, CSV and JSON exports."""

from spokes.sources.exports import (
    cached_result,
    export_csv,
    export_json,
    nested_as_json,
    read_csv_export,
    read_json_export,
)
from spokes.sources.paths import is_complete, path_exists
from spokes.sources.tables import (
    complete_versions,
    latest_version,
    new_version_path,
    read_latest,
    read_table,
    table_path,
    write_table,
    write_version,
)
from spokes.sources.trips_csv import read_trips_csv, require_not_null
from spokes.sources.vault_json import read_items, read_json_records, read_users, read_vaults

__all__ = [
    "cached_result",
    "complete_versions",
    "latest_version",
    "new_version_path",
    "read_latest",
    "export_csv",
    "export_json",
    "is_complete",
    "nested_as_json",
    "path_exists",
    "read_csv_export",
    "read_items",
    "read_json_export",
    "read_json_records",
    "read_table",
    "read_trips_csv",
    "read_users",
    "read_vaults",
    "require_not_null",
    "table_path",
    "write_table",
    "write_version",
]
