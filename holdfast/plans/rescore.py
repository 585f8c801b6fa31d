"""Incremental update of the gold table, rescoring only the accounts that new loads may have affected.

Events are still scanned, but only those of affected customers are cleaned and sorted. Ranks are relative,
so they are recomputed for all accounts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.cleaning import silver
from holdfast.functions.text import email_domain
from holdfast.ingest.bronze import BronzeTable
from holdfast.operators.joins import lookup, semi_join, not_matching, union_all
from holdfast.operators.sifting import sift
from holdfast.plans.refresh import build_provenance
from holdfast.schemas import (
    ACCOUNTS,
    CONTRACTS,
    EVENTS,
    SOURCE_TABLES,
    TICKETS,
    Layer,
    TableSpec,
)
from holdfast.scoring.gold import (
    SCORE_COLUMNS,
    build_gold_from_bronze,
    build_gold_table,
    score_accounts,
    score_changes,
)
from holdfast.scoring.rules import DEFAULT_RULES, ScoringRules
from holdfast.scoring.signals import affects_score
from holdfast.session import run_concurrently
from holdfast.sources.lakehouse import Lakehouse
from holdfast.sources.scratch import ScratchSpace

Changes = dict[TableSpec, DataFrame]


def score_bronze(
    lake: Lakehouse, as_of: date, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Write gold directly from bronze, for a lakehouse that does not need materialized silver tables."""
    provenance = build_provenance(lake, as_of, rules)
    return lake.gold.replace(
        build_gold_from_bronze(lake.read_layer("bronze"), as_of, rules), **provenance
    )


def rescore(
    lake: Lakehouse, as_of: date, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Update gold with the loads since its last write, and return the accounts whose signals this call changed.

    The changes are also logged in ``ops/score_changes`` under the resulting gold version. Falls back to a full
    rescore if the date or rules differ from gold's, or if anything other than a load has written to bronze.
    """
    previous_gold = lake.gold.read()
    provenance = build_provenance(lake, as_of, rules)
    if provenance == lake.gold.notes:
        return score_changes(previous_gold, previous_gold).limit(0)
    changes = _get_bronze_changes(lake, lake.gold.notes, provenance)
    bronze = lake.read_layer("bronze")
    change_log = lake.table("ops", "score_changes")
    next_version = lake.gold.head.version + 1
    with ScratchSpace(lake.spark) as scratch:
        if changes is None:
            stale, unaffected, inputs = (
                previous_gold,
                previous_gold.limit(0),
                silver.build_silver_layer(bronze, as_of),
            )
        else:
            affected_ids, inputs = _get_affected_inputs(
                bronze, changes, as_of, rules, scratch
            )
            stale, unaffected = semi_join(previous_gold, affected_ids), not_matching(
                previous_gold, affected_ids
            )
        rescored = scratch.keep(
            score_accounts(inputs, as_of, rules).select(*SCORE_COLUMNS)
        )
        # Write the change log first. If the job fails between the two commits, the next run overwrites this partition.
        log_entries = score_changes(stale, rescored).withColumn(
            "gold_version", F.lit(next_version)
        )
        log_entries = change_log.replace_partition(str(next_version), log_entries)
        lake.gold.replace(
            build_gold_table(unaffected.select(*SCORE_COLUMNS).unionByName(rescored)),
            **provenance,
        )
    return log_entries.drop("gold_version")


def _get_bronze_changes(
    lake: Lakehouse, old_provenance: dict, new_provenance: dict
) -> Changes | None:
    """Return the changed rows of each modified bronze table, or None if a full rescore is required."""
    if any(
        old_provenance.get(name) != new_provenance[name] for name in ("as_of", "rules")
    ):
        return None
    try:
        changes = {
            spec: BronzeTable(lake, spec).changes_since(
                old_provenance["bronze"][spec.name]
            )
            for spec in SOURCE_TABLES
        }
    except LookupError:
        return None
    return {spec: df for spec, df in changes.items() if df is not None}


def _before_and_after_images(changes: DataFrame) -> DataFrame:
    """Explode each change into its before image, if any, and its after image."""
    return changes.select(F.inline(F.array_compact(F.array("before", "after"))))


def _get_affected_inputs(
    bronze: Layer,
    changes: Changes,
    as_of: date,
    rules: ScoringRules,
    scratch: ScratchSpace,
) -> tuple[DataFrame, Layer]:
    """Return the IDs of accounts whose gold row may have changed, and the silver data needed to score them.

    Duplicates of an event can have different domains and so map to different accounts. They always share an
    ``org_id``, so events are tracked and filtered by organisation.
    """
    accounts = silver.clean_accounts(bronze.accounts)
    is_recent = affects_score(as_of, rules)
    org_domains = (
        bronze.events.groupBy("org_id", "admin_email")
        .agg(F.bool_or(is_recent).alias("is_recent"))
        .withColumn("email_domain", email_domain("admin_email"))
        .drop("admin_email")
    )
    domain_lookup, org_domains = run_concurrently(
        accounts.sparkSession,
        scratch.keep,
        [silver.build_domain_lookup(accounts), org_domains],
    )
    affected_ids = scratch.keep(
        _find_affected_accounts(changes, accounts, domain_lookup, org_domains)
    )
    orgs = scratch.keep(
        _find_orgs_to_read(
            affected_ids, lookup(org_domains, domain_lookup, "email_domain")
        )
    )
    older_events = sift(
        bronze.events.filter(~is_recent.eqNullSafe(True)),
        orgs.filter("whole_history").select("org_id"),
    )
    candidates = bronze.events.filter(is_recent).unionByName(older_events.candidates)
    events = lookup(candidates, orgs, "org_id").filter(
        is_recent | F.col("whole_history")
    )
    return affected_ids, Layer(
        semi_join(accounts, affected_ids),
        semi_join(silver.clean_contracts(bronze.contracts, as_of), affected_ids),
        silver.clean_events(events, domain_lookup, as_of),
        silver.clean_tickets(bronze.tickets, semi_join(domain_lookup, affected_ids)),
    )


def _find_affected_accounts(
    changes: Changes,
    accounts: DataFrame,
    domain_lookup: DataFrame,
    org_domains: DataFrame,
) -> DataFrame:
    """Find accounts that have changed rows, share a changed domain, or may gain or lose events in deduplication."""
    account_dfs, org_dfs = [], []
    if ACCOUNTS in changes:
        has_domain_changed = ~email_domain("after.billing_email").eqNullSafe(
            email_domain("before.billing_email")
        )
        account_images = silver.clean_accounts(
            _before_and_after_images(changes[ACCOUNTS].filter(has_domain_changed))
        )
        changed_domains = account_images.select("email_domain").dropna().distinct()
        account_dfs += [changes[ACCOUNTS], semi_join(accounts, changed_domains)]
        org_dfs.append(semi_join(org_domains, changed_domains))
    if CONTRACTS in changes:
        account_dfs.append(_before_and_after_images(changes[CONTRACTS]))
    if TICKETS in changes:
        account_dfs.append(
            silver.join_accounts_by_domain(
                _before_and_after_images(changes[TICKETS]),
                "requester_email",
                domain_lookup,
            )
        )
    if EVENTS in changes:
        org_dfs.append(_before_and_after_images(changes[EVENTS]))
    if org_dfs:
        affected_domains = semi_join(
            org_domains, union_all(df.select("org_id") for df in org_dfs).distinct()
        )
        account_dfs.append(lookup(affected_domains, domain_lookup, "email_domain"))
    return union_all(df.select("account_id") for df in account_dfs).distinct()


def _find_orgs_to_read(affected_ids: DataFrame, org_accounts: DataFrame) -> DataFrame:
    """Return the affected accounts' organisations, flagged ``whole_history`` where recent events may not be enough.

    Older events matter only for accounts with no recent ones. An account is guaranteed recent events if all of an
    organisation's matched recent events map to it, since deduplication cannot then assign them to another account.
    """
    known_active_accounts = (
        org_accounts.filter("is_recent")
        .groupBy("org_id")
        .agg(
            F.min("account_id").alias("account_id"), F.max("account_id").alias("rival")
        )
        .filter(F.col("account_id") == F.col("rival"))
        .select("account_id", F.lit(True).alias("is_active"))
        .distinct()
    )
    affected_orgs = lookup(
        org_accounts,
        affected_ids.join(known_active_accounts, "account_id", "left"),
        "account_id",
    )
    return affected_orgs.groupBy("org_id").agg(
        F.bool_or(F.isnull("is_active")).alias("whole_history")
    )
