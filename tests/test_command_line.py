"""The command-line runner writes a job's result in the chosen format."""

from __future__ import annotations

import os
import tempfile

import pytest

from spokes.__main__ import run
from spokes.plans import trip_reports
from tests.conftest import assert_same_rows, data_dir, spark_rows


def test_runner_writes_the_job_result(spark):
    tables = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "busiest")
    assert run(["busiest_weekdays", tables, out, "--format", "parquet"]) == 0
    assert_same_rows(spark_rows(spark.read.parquet(out)),
                     spark_rows(trip_reports.busiest_weekdays(spark, tables)))


def test_runner_writes_nested_results_as_csv(spark):
    tables = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "daily")
    assert run(["daily_summary", tables, out, "--format", "csv"]) == 0
    assert spark.read.option("header", True).csv(out).count() == trip_reports.daily_summary(spark, tables).count()


def test_runner_shows_how_many_items_expired(spark, caplog):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "expired")
    assert run(["expiry_report", data_dir("sf0.001"), out]) == 0
    assert f"{spark.read.parquet(out).count()} expired items written" in caplog.text


def test_runner_takes_the_parameters_of_an_audit(spark):
    tables = data_dir("sf0.001")
    vault = spark.read.parquet(f"{tables}/vaults.parquet").where("can_manage").first().id
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "audit")
    assert run(["credential_audit_run", tables, out, "--as-of", "2030-01-01", "--max-age-days", "0", "--vault", vault]) == 0
    [row] = spark.read.parquet(out).collect()
    assert row.vault_id == vault and row.expired_items == row.logins


def test_runner_refuses_parameters_that_a_job_lacks(capsys):
    for wrong in (["busiest_weekdays", "tables", "out", "--max-age-days", "3"], ["refresh_trip_reports", "tables", "out"]):
        with pytest.raises(SystemExit):
            run(wrong)
    assert "missing a required argument" in capsys.readouterr().err
