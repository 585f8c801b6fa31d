"""Full refresh of silver and gold from bronze."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.cleaning.silver import (
    clean_accounts,
    clean_contracts,
    clean_events,
    clean_tickets,
    build_domain_lookup,
    build_duplicate_filter,
)
from holdfast.ingest.bronze import BronzeTable
from holdfast.operators.joins import union_all
from holdfast.schemas import ACCOUNTS, CONTRACTS, EVENTS, SOURCE_TABLES, TICKETS, Layer
from holdfast.scoring.gold import build_gold_table, score_accounts
from holdfast.scoring.rules import DEFAULT_RULES, ScoringRules
from holdfast.session import bounded_tasks, run_concurrently
from holdfast.sources.lakehouse import LAYER_TABLES, Lakehouse


def build_provenance(lake: Lakehouse, as_of: date, rules: ScoringRules) -> dict:
    """Return the date, rules and current bronze positions, which are stored with gold for incremental rescoring."""
    positions = {spec.name: BronzeTable(lake, spec).position for spec in SOURCE_TABLES}
    return {"as_of": as_of.isoformat(), "rules": repr(rules), "bronze": positions}


def refresh_layers(
    lake: Lakehouse, as_of: date, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild silver accounts, then the other silver tables concurrently, then gold. Return the gold table.

    Gold reads exactly the versions written by this call. If a step fails, the error propagates and gold is left
    unchanged. Each table is replaced atomically, and a rerun completes the refresh.
    """
    provenance = build_provenance(lake, as_of, rules)
    with bounded_tasks(lake.spark, _max_bronze_row_count(lake)):
        silver = _refresh_silver(lake, as_of)
        return lake.gold.replace(
            build_gold_table(score_accounts(silver, as_of, rules)), **provenance
        )


def _max_bronze_row_count(lake: Lakehouse) -> int:
    return max(
        run_concurrently(
            lake.spark, lambda spec: BronzeTable(lake, spec).row_count, SOURCE_TABLES
        )
    )


def _refresh_silver(lake: Lakehouse, as_of: date) -> Layer:
    bronze = lake.read_layer("bronze")
    accounts = lake.silver(ACCOUNTS).replace(clean_accounts(bronze.accounts))
    domain_lookup = build_domain_lookup(accounts)
    cleaned = {
        CONTRACTS: clean_contracts(bronze.contracts, as_of),
        EVENTS: clean_events(
            bronze.events, domain_lookup, as_of, build_duplicate_filter(bronze.events)
        ),
        TICKETS: clean_tickets(bronze.tickets, domain_lookup),
    }
    return Layer(
        accounts,
        *run_concurrently(
            lake.spark, lambda spec: lake.silver(spec).replace(cleaned[spec]), cleaned
        ),
    )


def summarize_refresh(lake: Lakehouse) -> DataFrame:
    """Count the rows and distinct accounts in each stored silver and gold table, in refresh order."""
    steps = [
        (layer, name) for layer in ("silver", "gold") for name in LAYER_TABLES[layer]
    ]
    return union_all(
        lake.table(layer, name)
        .read()
        .agg(
            F.lit(step_no).alias("step_no"),
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("account_id").alias("account_count"),
        )
        for step_no, (layer, name) in enumerate(steps, 1)
    )
