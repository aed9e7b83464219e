"""Credential-audit jobs over the exported ``vaults``, ``vault_items``, ``vault_users``
and ``webhook_responses`` tables.

The standard run audits the listing taken in early July 2025 against a
90-day rotation rule, for one vault or for every managed vault.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.operators import audit
from spokes.session import work_dir
from spokes.sources.exports import VERBATIM_CSV, export_json, read_csv_export, read_json_export
from spokes.sources.tables import read_table

LOG = logging.getLogger(__name__)

#: Parameters of the standard audit run.
AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)
MAX_AGE_DAYS = 90
AUDITED_VAULT_ID = "gk7xm3u6lcpijmfuzg4acvxxxw"

REPORT_SCHEMA = T.StructType([
    T.StructField("itemID", T.StringType()),
    T.StructField("itemName", T.StringType()),
    T.StructField("itemUpdatedAt", T.StringType()),
    T.StructField("itemAge", T.LongType()),
])
REPORT_WITH_VAULT_SCHEMA = T.StructType(REPORT_SCHEMA.fields + [
    T.StructField("vaultID", T.StringType()),
    T.StructField("vaultName", T.StringType()),
])
OUTBOX_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("itemTitle", T.StringType()),
    T.StructField("user_email", T.StringType()),
    T.StructField("itemAge", T.LongType()),
    T.StructField("message", T.StringType()),
])
RESEND_SCHEMA = "item_id string, item_age long, attempts long, last_status int, last_error string, message string"
HAND_OVER_SCHEMA = "item_id string, vault_id string, item_age long, editor_state string, owner_id string, owner_logins long, message string"


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "vault_items"), read_table(spark, tables_dir, "vaults")


def write_report_csv(report: DataFrame, path: str) -> int:
    """Writes a sorted report as CSV with a header (also when empty) to the new path ``path``.

    Fields with commas, quotes or line breaks are quoted with doubled
    quotes and nothing is trimmed. The part files keep the sort order.
    Returns the number of rows written.
    """
    report.write.mode("errorifexists").options(**VERBATIM_CSV).csv(path)
    return report.sparkSession.read.schema(report.schema).options(**VERBATIM_CSV) \
        .option("multiLine", "true").csv(path).count()


def expiry_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the stale-login report of the audited vault and returns the written rows."""
    items, vaults = _tables(spark, tables_dir)
    report = audit.expiry_report(items, vaults, AS_OF, MAX_AGE_DAYS, [AUDITED_VAULT_ID])
    path = out_dir or work_dir(spark, "expiry_report")
    expired = write_report_csv(report, path)
    LOG.info("expiry report for vault %s: %d expired items written to %s", AUDITED_VAULT_ID, expired, path)
    return read_csv_export(spark, path, REPORT_SCHEMA)


def expiry_report_all_vaults(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the stale-login report across every managed vault and returns the written rows."""
    items, vaults = _tables(spark, tables_dir)
    report = audit.expiry_report(items, vaults, AS_OF, MAX_AGE_DAYS, None, with_vault=True)
    path = out_dir or work_dir(spark, "expiry_report_all_vaults")
    expired = write_report_csv(report, path)
    LOG.info("expiry report for all managed vaults: %d expired items written to %s", expired, path)
    return read_csv_export(spark, path, REPORT_WITH_VAULT_SCHEMA)


def expired_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, vaults = _tables(spark, tables_dir)
    return audit.expired_count(audit.expiry_report(items, vaults, AS_OF, MAX_AGE_DAYS, [AUDITED_VAULT_ID]))


def managed_vault_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.managed_vault_list(read_table(spark, tables_dir, "vaults"))


def login_item_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, vaults = _tables(spark, tables_dir)
    return audit.login_item_ages(items, vaults, AS_OF, [AUDITED_VAULT_ID])


def outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages to send for the audited vault (not written)."""
    items, vaults = _tables(spark, tables_dir)
    return audit.notification_outbox(items, vaults, read_table(spark, tables_dir, "vault_users"),
                                     AS_OF, MAX_AGE_DAYS, [AUDITED_VAULT_ID])


def expiry_notifications(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the outbox, oldest first, as JSON Lines and returns the written messages."""
    path = out_dir or work_dir(spark, "expiry_notifications")
    export_json(outbox(spark, tables_dir), path)
    return read_json_export(spark, path, OUTBOX_SCHEMA)


def delivery_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.delivery_log(outbox(spark, tables_dir), read_table(spark, tables_dir, "webhook_responses"))


def resend_failed_notifications(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the messages of all managed vaults that no attempt has delivered yet, oldest first, and returns them."""
    items, vaults = _tables(spark, tables_dir)
    messages = audit.notification_outbox(items, vaults, read_table(spark, tables_dir, "vault_users"), AS_OF, MAX_AGE_DAYS)
    path = out_dir or work_dir(spark, "resend_failed_notifications")
    export_json(audit.undelivered_messages(messages, read_table(spark, tables_dir, "webhook_responses")), path)
    return read_json_export(spark, path, RESEND_SCHEMA)


def hand_over_logins(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes a message to the new owner of each login whose last editor is gone, oldest first, and returns them."""
    items, vaults = _tables(spark, tables_dir)
    path = out_dir or work_dir(spark, "hand_over_logins")
    export_json(audit.hand_over_logins(items, vaults, read_table(spark, tables_dir, "vault_users"), AS_OF), path)
    return read_json_export(spark, path, HAND_OVER_SCHEMA)


def credential_audit_run(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = AS_OF, max_age_days: int = MAX_AGE_DAYS,
                         vault_ids: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Audits the chosen vaults, or every managed one, and returns a summary of each.

    Writes the expiry report as CSV to ``report`` and the messages as JSON
    Lines to ``messages`` under ``out_dir``, oldest first. Both are counted
    while they are written, and the total number of expired items is logged.
    """
    items, vaults = _tables(spark, tables_dir)
    users = read_table(spark, tables_dir, "vault_users")
    path = out_dir or work_dir(spark, "credential_audit_run")
    chosen = (as_of, max_age_days, vault_ids)
    reported, addressed = Observation("report"), Observation("messages")
    rows = F.count(F.lit(1)).alias("rows")
    report = audit.expiry_report(items, vaults, *chosen, with_vault=True).observe(reported, rows)
    report.write.mode("errorifexists").options(**VERBATIM_CSV).csv(f"{path}/report")
    export_json(audit.notification_outbox(items, vaults, users, *chosen).observe(addressed, rows), f"{path}/messages")
    expired, messages = reported.get["rows"], addressed.get["rows"]
    if expired != messages:
        raise RuntimeError(f"{expired} expired items but {messages} messages; the tables changed during the audit")
    LOG.info("credential audit as of %s: %d expired items written to %s", as_of, expired, path)
    return audit.vault_summary(items, vaults, users, *chosen)
