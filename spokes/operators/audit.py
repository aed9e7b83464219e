"""Credential-age audit over exported vault metadata (no secret is ever read).

The audit finds login items whose last update is at least ``max_age_days``
old in the vaults the auditing account may manage, reports them oldest
first, and addresses one chat message per item to its last editor when that
editor is an active user. Item ages use a fixed ``as_of`` time rather than
the clock, so a report can be reproduced.

Items arrive either as the raw listing (with a nested ``vault`` struct) or
flattened (with ``vault_id``); :func:`flatten_items` accepts both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions import age_days, iso_local_datetime
from spokes.operators.sizing import broadcast_if_small
from spokes.session import checkpointed

LOGIN = "LOGIN"
ACTIVE = "ACTIVE"
SERVICE = "SERVICE_ACCOUNT"


def flatten_items(items: DataFrame) -> DataFrame:
    """Items with a top-level ``vault_id`` (and ``vault_name``), whichever layout they came in."""
    if "vault_id" in items.columns:
        return items
    return items.select("*", F.col("vault.id").alias("vault_id"), F.col("vault.name").alias("vault_name"))


def managed_vaults(vaults: DataFrame) -> DataFrame:
    """The vaults the auditing account may manage."""
    return vaults.where(F.col("can_manage") == F.lit(True))


def managed_vault_list(vaults: DataFrame) -> DataFrame:
    """The choice of vaults to audit: ``vault_id, vault_name, vault_type`` by name, then id."""
    return (managed_vaults(vaults)
            .select(F.col("id").alias("vault_id"), F.col("name").alias("vault_name"), F.col("type").alias("vault_type"))
            .orderBy("vault_name", "vault_id"))


def items_in_managed_vaults(items: DataFrame, vaults: DataFrame) -> DataFrame:
    """Items whose vault the account may manage (a semi join, so items are never repeated)."""
    managed = broadcast_if_small(managed_vaults(vaults).select(F.col("id").alias("_managed_id")))
    flat = flatten_items(items)
    return flat.join(managed, flat.vault_id == managed._managed_id, "left_semi")


def login_items(items: DataFrame, vault_ids: list[str] | None = None) -> DataFrame:
    """Login items (category compared ignoring case), of the given vaults or of all when ``None``."""
    flat = flatten_items(items)
    logins = flat.where(F.upper(F.col("category")) == LOGIN)
    if vault_ids is not None:
        logins = logins.where(F.col("vault_id").isin(*vault_ids))
    return logins


def item_ages(items: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Adds ``age_days``: whole days from ``updated_at`` to ``as_of``, floored.

    Any zone in ``updated_at`` is discarded, not applied. Text that is not
    ISO 8601 gives a null age, and such an item never expires.
    """
    return items.withColumn("age_days", age_days(iso_local_datetime("updated_at"), as_of))


def expired_items(aged: DataFrame, max_age_days: int = 90) -> DataFrame:
    """Items at least ``max_age_days`` old (the threshold is inclusive)."""
    return aged.where(F.col("age_days") >= F.lit(max_age_days))


def oldest_first(aged: DataFrame) -> DataFrame:
    """Sorted by age, descending, then by item id."""
    return aged.orderBy(F.col("age_days").desc_nulls_last(), F.col("id").asc())


def audited_items(items: DataFrame, vaults: DataFrame, as_of: dt.datetime | str,
                  vault_ids: list[str] | None = None) -> DataFrame:
    """Login items of managed vaults (optionally only ``vault_ids``) with their ages."""
    candidates = items_in_managed_vaults(login_items(items, vault_ids), vaults)
    return item_ages(candidates, as_of)


def login_item_ages(items: DataFrame, vaults: DataFrame, as_of: dt.datetime | str,
                    vault_ids: list[str] | None = None) -> DataFrame:
    """Every audited login item with its age, before any threshold, oldest first."""
    aged = audited_items(items, vaults, as_of, vault_ids)
    return oldest_first(aged).select(F.col("id").alias("item_id"), "title", "updated_at",
                                     "last_edited_by", "age_days")


def expiry_report(items: DataFrame, vaults: DataFrame, as_of: dt.datetime | str,
                  max_age_days: int = 90, vault_ids: list[str] | None = None,
                  with_vault: bool = False) -> DataFrame:
    """The stale-login report: ``itemID, itemName, itemUpdatedAt, itemAge``, oldest first.

    ``with_vault`` adds ``vaultID`` and ``vaultName`` (the name in the vault
    listing) for reports that span vaults.
    """
    expired = expired_items(audited_items(items, vaults, as_of, vault_ids), max_age_days)
    cols = [F.col("id").alias("itemID"), F.col("title").alias("itemName"),
            F.col("updated_at").alias("itemUpdatedAt"), F.col("age_days").alias("itemAge")]
    if with_vault:
        names = broadcast_if_small(managed_vaults(vaults).select(F.col("id").alias("vaultID"),
                                                                F.col("name").alias("vaultName")))
        expired = expired.join(names, expired.vault_id == names.vaultID, "left")
        cols += ["vaultID", "vaultName"]
    return expired.select(*cols).orderBy(F.col("itemAge").desc(), F.col("itemID").asc())


def expired_count(report: DataFrame) -> DataFrame:
    """The number of expired items in one row: ``expired_items``."""
    return report.agg(F.count(F.lit(1)).alias("expired_items"))


def resolve_active_editor(items: DataFrame, users: DataFrame) -> DataFrame:
    """Adds ``user_email``: the last editor's email when that user is ``ACTIVE``, else null.

    Items are kept whatever the editor's state, and unknown editors get a
    null email. User ids are unique, so no item is repeated.
    """
    active = broadcast_if_small(users.where(F.col("state") == ACTIVE)
                                .select(F.col("id").alias("_user_id"), F.col("email").alias("user_email")))
    return items.join(active, items.last_edited_by == active._user_id, "left").drop("_user_id")


def notification_outbox(items: DataFrame, vaults: DataFrame, users: DataFrame, as_of: dt.datetime | str,
                        max_age_days: int = 90, vault_ids: list[str] | None = None) -> DataFrame:
    """One message per expired login item: ``item_id, itemTitle, user_email, itemAge, message``.

    ``message`` is the JSON object ``{"itemTitle": ..., "user_email": ...}``
    with a null email written as null. Messages are not merged per user.
    """
    expired = expired_items(audited_items(items, vaults, as_of, vault_ids), max_age_days)
    addressed = resolve_active_editor(expired, users)
    return (addressed.select(
        F.col("id").alias("item_id"), F.col("title").alias("itemTitle"), "user_email",
        F.col("age_days").alias("itemAge"))
        .select("*", F.to_json(F.struct("itemTitle", "user_email"), {"ignoreNullFields": "false"}).alias("message"))
        .orderBy(F.col("itemAge").desc(), F.col("item_id").asc()))


def hand_over_logins(items: DataFrame, vaults: DataFrame, users: DataFrame, as_of: dt.datetime | str,
                     vault_ids: list[str] | None = None) -> DataFrame:
    """Logins whose last editor is no active user, with the colleague to ask instead, oldest first.

    That is the active person who last edited the most logins of the vault,
    of equals the one with the smallest id; service accounts are never asked.
    A vault without such a person has null ``owner_id`` and ``owner_logins``,
    and its messages have no address. Logins of any age are listed, those of
    unknown age last.
    """
    logins = audited_items(items, vaults, as_of, vault_ids)
    editors = users.select(F.col("id").alias("_user_id"), F.col("state").alias("editor_state"), "email",
                           (~F.col("type").eqNullSafe(SERVICE)).alias("is_person"))
    active = F.coalesce(F.col("editor_state") == ACTIVE, F.lit(False))
    # counted per vault and editor before users are looked up, so that a vault with most of the logins is a few rows
    edits = logins.groupBy("vault_id", "last_edited_by").agg(F.count("*").alias("n"))
    owner = F.min(F.struct((-F.col("n")).alias("order"), F.col("_user_id").alias("id"), "email"))
    owners = checkpointed(edits.join(editors.where(active & F.col("is_person")), F.col("last_edited_by") == F.col("_user_id"))
                          .groupBy(F.col("vault_id").alias("_vault_id")).agg(owner.alias("owner")))
    left = (logins.join(broadcast_if_small(editors), F.col("last_edited_by") == F.col("_user_id"), "left").where(~active)
            .join(broadcast_if_small(owners), F.col("vault_id") == F.col("_vault_id"), "left"))
    message = F.struct(F.col("title").alias("itemTitle"), F.col("owner.email").alias("user_email"))
    return (left.select(F.col("id").alias("item_id"), "vault_id", F.col("age_days").alias("item_age"), "editor_state", F.col("owner.id").alias("owner_id"),
                        (-F.col("owner.order")).alias("owner_logins"), F.to_json(message, {"ignoreNullFields": "false"}).alias("message"))
            .orderBy(F.col("item_age").desc_nulls_last(), F.col("item_id").asc()))


def vault_summary(items: DataFrame, vaults: DataFrame, users: DataFrame, as_of: dt.datetime | str,
                  max_age_days: int = 90, vault_ids: list[str] | None = None) -> DataFrame:
    """The audit in figures, one row per audited vault, also without items.

    ``vault_id, vault_name, logins, expired_items, oldest_age`` of the
    expired ones, ``without_recipient`` (expired items whose last editor is
    no active user) and ``editors_to_notify`` (different editors of the
    others). A chosen vault that the account may not manage is left out.
    """
    audited = managed_vaults(vaults) if vault_ids is None else managed_vaults(vaults).where(F.col("id").isin(*vault_ids))
    active = broadcast_if_small(users.where(F.col("state") == ACTIVE).select(F.col("id").alias("_user_id")))
    logins = audited_items(items, vaults, as_of, vault_ids)
    logins = logins.join(active, logins.last_edited_by == active._user_id, "left")
    expired = F.coalesce(F.col("age_days") >= max_age_days, F.lit(False))
    figures = logins.groupBy("vault_id").agg(
        F.count(F.lit(1)).alias("logins"), F.count_if(expired).alias("expired_items"), F.max(F.when(expired, F.col("age_days"))).alias("oldest_age"),
        F.count_if(expired & F.col("_user_id").isNull()).alias("without_recipient"),
        F.count_distinct(F.when(expired, F.col("_user_id"))).alias("editors_to_notify"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) if c != "oldest_age" else F.col(c) for c in figures.columns[1:]]
    return (audited.select(F.col("id").alias("vault_id"), F.col("name").alias("vault_name"))
            .join(figures, "vault_id", "left").select("vault_id", "vault_name", *counts))


def delivery_log(outbox: DataFrame, responses: DataFrame) -> DataFrame:
    """Recorded delivery attempts for the outbox's items, as ``INFO`` (status 200) or ``ERROR``.

    Retries give several rows per item. ``error_text`` is the response body
    of a failed attempt.
    """
    # The outbox ids are checkpointed so the size check and the join share one computation.
    wanted = broadcast_if_small(checkpointed(outbox.select(F.col("item_id").alias("_item_id")).distinct()))
    ok = F.col("status_code") == 200
    return (responses.join(wanted, responses.item_id == wanted._item_id, "left_semi")
            .select("delivery_id", "item_id", "sent_at", "status_code",
                    F.when(ok, F.lit("INFO")).otherwise(F.lit("ERROR")).alias("level"),
                    F.when(ok, F.lit(None).cast("string")).otherwise(F.col("body")).alias("error_text"))
            .orderBy("sent_at", "delivery_id"))


def undelivered_messages(outbox: DataFrame, responses: DataFrame) -> DataFrame:
    """The outbox's messages without a successful attempt (status 200), oldest first, with their last failure.

    A success at any time leaves a message out, even if later attempts
    failed. Messages that were never attempted have no last status or error.
    """
    last = F.max_by(F.struct("status_code", "body"), F.struct("sent_at", "delivery_id"))
    tried = responses.groupBy("item_id").agg(
        F.count("*").alias("attempts"), last.alias("last"),
        F.max(F.coalesce(F.col("status_code") == 200, F.lit(False))).alias("delivered"))
    return (outbox.join(tried, "item_id", "left").where(~F.coalesce("delivered", F.lit(False)))
            .select("item_id", F.col("itemAge").alias("item_age"), F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"),
                    F.col("last.status_code").alias("last_status"), F.col("last.body").alias("last_error"), "message")
            .orderBy(F.col("item_age").desc(), F.col("item_id").asc()))
