"""Runs one job over a folder of tables and writes its result.

    python -m spokes JOB TABLES_DIR OUTPUT [--format parquet|json|csv] [--master URL]
    python -m spokes credential_audit_run TABLES_DIR OUTPUT --as-of 2025-10-01 --max-age-days 180 --vault ID --vault ID
    python -m spokes refresh_trip_reports TABLES_DIR OUTPUT --files NEW_FILES_DIR --store STORED_TABLES_DIR
    spark-submit path/to/spokes/__main__.py JOB TABLES_DIR OUTPUT ...

``TABLES_DIR`` holds the Parquet tables (``rides.parquet``,
``station_overrides.parquet``, ``vaults.parquet``, ...). ``OUTPUT`` must not
exist yet. Nested columns are written as JSON text when the format is CSV.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys

from spokes.plans.catalog import JOBS
from spokes.session import build_session
from spokes.sources.exports import export_csv, export_json


def run(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spokes", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--format", choices=["parquet", "json", "csv"], default="parquet")
    parser.add_argument("--master", default=None, help="Spark master; spark-submit sets it otherwise")
    own = parser.add_argument_group("parameters of single jobs")
    own.add_argument("--as-of", type=dt.datetime.fromisoformat, help="date of the audit")
    own.add_argument("--max-age-days", type=int, help="age from which a login is stale")
    own.add_argument("--vault", dest="vault_ids", action="append", metavar="ID", help="a vault to audit; repeat for more")
    own.add_argument("--since", type=dt.datetime.fromisoformat, help="score trips from this date, by what earlier ones show")
    own.add_argument("--files", help="folder of monthly trip files")
    own.add_argument("--store", help="folder of the stored trip tables and reports")
    args = parser.parse_args(argv)
    given = {a.dest: value for a in own._group_actions if (value := getattr(args, a.dest)) is not None}
    try:
        inspect.signature(JOBS[args.job]).bind(None, args.tables_dir, **given)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("spokes").setLevel(logging.INFO)  # what jobs report, such as the number of expired items
    spark = build_session(f"spokes-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.tables_dir, **given)
    if args.format == "csv":
        export_csv(result, args.output)
    elif args.format == "json":
        export_json(result, args.output)
    else:
        result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(run())
