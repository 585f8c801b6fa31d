"""SCD Type 2 account history, which preserves the versions that upserts overwrite along with their validity periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import zero_if_null
from holdfast.ingest.bronze import BronzeTable
from holdfast.operators.ranking import rows_through_current
from holdfast.schemas import ACCOUNTS
from holdfast.sources.lakehouse import Lakehouse
from holdfast.sources.scratch import ScratchSpace

TRACKED_COLUMNS = ("status", "plan", "mrr", "cs_owner", "health_score")


def _tracked_struct(row_image: str) -> Column:
    return F.struct(*(f"{row_image}.{name}" for name in TRACKED_COLUMNS))


def build_initial_versions(accounts: DataFrame) -> DataFrame:
    """Build version 1 of each bronze account, valid from its initial ingestion time."""
    return accounts.select(
        "account_id",
        F.lit(1).alias("version_no"),
        *TRACKED_COLUMNS,
        F.col("ingested_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )


def build_version_updates(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the new versions created by bronze changes, plus the superseded versions with ``valid_to`` set."""
    new_versions = changes.filter(
        F.isnull("before")
        | ~_tracked_struct("after").eqNullSafe(_tracked_struct("before"))
    ).select(
        "account_id",
        *(f"after.{name}" for name in TRACKED_COLUMNS),
        F.col("delivered_at").alias("valid_from"),
        "load_no",
        "step",
    )
    current_versions = history.filter(F.isnull("valid_to")).join(
        new_versions, "account_id", "left_semi"
    )
    account_window = Window.partitionBy("account_id").orderBy(
        F.asc_nulls_first("load_no"), "step"
    )
    running_window = rows_through_current(account_window)
    version_no = zero_if_null(F.max("version_no").over(running_window)) + F.count(
        "step"
    ).over(running_window)
    return (
        current_versions.unionByName(new_versions, allowMissingColumns=True)
        .withColumns(
            {
                "version_no": version_no.cast("int"),
                "valid_to": F.lead("valid_from").over(account_window),
            }
        )
        .select(*history.columns)
    )


def _diff_against_history(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pair each account with its current history version as a change record stamped with the current time."""
    before = history.filter(F.isnull("valid_to")).select(
        "account_id", F.struct(*TRACKED_COLUMNS).alias("before")
    )
    after = accounts.select("account_id", F.struct(*TRACKED_COLUMNS).alias("after"))
    metadata_columns = {
        "delivered_at": F.current_timestamp(),
        "load_no": F.lit(0),
        "step": F.lit(1),
    }
    return after.join(before, "account_id", "left").withColumns(metadata_columns)


def update_account_history(lake: Lakehouse) -> DataFrame:
    """Merge the changes loaded since the last call into ``ops/account_history`` and return that table.

    The first call initialises the history from the current bronze accounts. If bronze was modified outside a load,
    the intermediate changes are unavailable, so each changed account gets one new version valid from the current time.
    """
    accounts = BronzeTable(lake, ACCOUNTS)
    history = lake.table("ops", "account_history")
    position = accounts.position
    if not history.exists:
        return history.replace(
            build_initial_versions(accounts.table.read()), position=position
        )
    try:
        changes = accounts.changes_since(history.notes["position"])
    except LookupError:
        changes = _diff_against_history(history.read(), accounts.table.read())
    if changes is not None:
        with ScratchSpace(lake.spark) as scratch:
            versions = scratch.keep(build_version_updates(history.read(), changes))
            history.merge(
                versions,
                stale=versions.select("account_id", "version_no"),
                position=position,
            )
    return history.read()
