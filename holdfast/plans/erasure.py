"""Erasure of churned customers and their contracts, events and tickets from bronze, silver and gold."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import zero_if_null
from holdfast.functions.text import clean_label, email_domain, usable_domain
from holdfast.ingest.loading import load_exports
from holdfast.operators.joins import not_matching, union_all
from holdfast.operators.sifting import without_keys
from holdfast.plans.refresh import refresh_layers
from holdfast.schemas import ACCOUNTS, CONTRACTS, EVENTS, SPECS_BY_NAME, TEXT, TICKETS
from holdfast.scoring.rules import DEFAULT_RULES, ScoringRules
from holdfast.session import run_concurrently, tasks_for
from holdfast.sources.lakehouse import LAYER_TABLES, Lakehouse
from holdfast.sources.literal import literal_table
from holdfast.sources.scratch import ScratchSpace

log = logging.getLogger(__name__)

CHURNED_STATUS = "Churned"
TABLES = [(layer, name) for layer, names in LAYER_TABLES.items() for name in names]


def erase_former_customers(
    lake: Lakehouse, as_of: date, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Erase churned customers and return each table's before, removed and after row counts.

    The counts are also recorded in ``ops/erasures``. An event or ticket is deleted if its email domain belongs only
    to erased accounts. If interrupted, a rerun completes the erasure and counts against the original table versions.

    Earlier versions of the nine tables still contain erased rows. Versions written by this run are deleted. The library
    never deletes other runs' data, so their folders are listed in ``ops/erasure_leftovers`` for the cleanup job.
    """
    erasure_log = lake.table("ops", "erasures")
    if not erasure_log.notes.get("began_at"):
        load_exports(
            lake, []
        )  # Complete the audit log of any interrupted load so its files are never reloaded.
        if not lake.gold.exists:
            refresh_layers(lake, as_of, rules)
        erasure_log.annotate(
            began_at=[lake.table(*table).head.version for table in TABLES]
        )

    _erase_from_bronze(lake)
    refresh_layers(lake, as_of, rules)
    counts = union_all(
        _erasure_counts(lake, *table, version)
        for table, version in zip(TABLES, erasure_log.notes["began_at"])
    )
    timestamped_counts = counts.withColumn("erased_at", F.current_timestamp())
    logged_counts = erasure_log.replace_partition(
        str(erasure_log.head.version), timestamped_counts, began_at=None
    )

    pending_cleanup = [
        {"folder": folder}
        for table in TABLES
        for folder in lake.table(*table).forget_earlier_versions()
    ]
    lake.table("ops", "erasure_leftovers").replace(
        literal_table(lake.spark, pending_cleanup, {"folder": TEXT})
    )
    if pending_cleanup:
        log.warning(
            "erased rows remain until the %d folders in ops/erasure_leftovers are removed",
            len(pending_cleanup),
        )
    return logged_counts.drop("erased_at")


def _erase_from_bronze(lake: Lakehouse) -> None:
    """Delete churned customers from bronze. Accounts are deleted last because a rerun needs them to find related rows."""
    bronze = lake.read_layer("bronze")
    is_churned = clean_label("status").eqNullSafe(CHURNED_STATUS)
    with ScratchSpace(lake.spark) as scratch:
        churned_domains = scratch.keep(
            bronze.accounts.groupBy(
                usable_domain("billing_email").alias("email_domain")
            )
            .agg(F.bool_and(is_churned).alias("abandoned"))
            .filter(F.col("abandoned") & F.isnotnull("email_domain"))
            .drop("abandoned")
        )

        def exclude_churned_domains(df: DataFrame, email_col: str) -> DataFrame:
            return without_keys(
                df.withColumn("email_domain", email_domain(email_col)), churned_domains
            ).drop("email_domain")

        remaining = {
            CONTRACTS: not_matching(
                bronze.contracts,
                bronze.accounts.filter(is_churned).select("account_id"),
            ),
            EVENTS: exclude_churned_domains(bronze.events, "admin_email"),
            TICKETS: exclude_churned_domains(bronze.tickets, "requester_email"),
        }
        run_concurrently(
            lake.spark,
            lambda spec: lake.bronze(spec).replace(remaining[spec]),
            remaining,
        )
    lake.bronze(ACCOUNTS).replace(bronze.accounts.filter(~is_churned))


def _erasure_counts(
    lake: Lakehouse, layer: str, name: str, start_version: int
) -> DataFrame:
    table = lake.table(layer, name)
    key = SPECS_BY_NAME.get(name, ACCOUNTS).key
    versions = [
        (table.read(at=table.version(start_version)), True),
        (table.read(), False),
    ]
    keys = union_all(
        df.select(key, F.lit(is_old).alias("is_old")) for df, is_old in versions
    )
    # Keys are nearly unique within a version, so partial aggregation before the shuffle would only waste memory.
    key_counts = (
        keys.repartition(tasks_for(lake.spark, keys.count()), key)
        .groupBy(key)
        .agg(
            F.count_if("is_old").alias("before"),
            F.count_if(~F.col("is_old")).alias("after"),
        )
    )
    return key_counts.agg(
        F.lit(layer).alias("layer"),
        F.lit(name).alias("table_name"),
        zero_if_null(F.sum("before")).alias("rows_before"),
        F.count_if(F.col("after") == 0).alias("rows_removed"),
        zero_if_null(F.sum("after")).alias("rows_after"),
    )
