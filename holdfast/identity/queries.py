"""Identity resolution queries that check and repair cross-system account matching for a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.cleaning.silver import clean_events, clean_tickets
from holdfast.identity import domains, duplicates, families
from holdfast.schemas import EVENTS, TICKETS
from holdfast.scoring.gold import score_changes, score_recent
from holdfast.session import run_concurrently
from holdfast.snapshot import Snapshot
from holdfast.sources.lakehouse import Lakehouse
from holdfast.sources.scratch import checkpointed


def _sightings(snapshot: Snapshot) -> DataFrame:
    return domains.aggregate_domain_activity(
        snapshot.raw(EVENTS), snapshot.raw(TICKETS)
    )


def unmatched_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return domains whose activity is excluded from scoring because they match no account's billing domain."""
    snapshot = Snapshot(spark, folder)
    return domains.unmatched_domains(_sightings(snapshot), snapshot.directory)


def shared_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts that share a domain. Its activity is attributed to only one, so their scores may mislead."""
    snapshot = Snapshot(spark, folder)
    return domains.shared_domains(
        snapshot.accounts, snapshot.directory, snapshot.events, snapshot.tickets
    )


def org_account_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the crosswalk from external customer ids to accounts, with the evidence for each mapping."""
    snapshot = Snapshot(spark, folder)
    table = Lakehouse.fresh(spark).table("silver", "org_account_crosswalk")
    return table.replace(domains.org_crosswalk(snapshot.events, snapshot.tickets))


def domain_typo_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely typos: unmatched domains at edit distance 1 from a customer domain."""
    snapshot = Snapshot(spark, folder)
    return domains.typo_matches(
        domains.unmatched_domains(_sightings(snapshot), snapshot.directory),
        snapshot.directory,
    )


def approx_heavy_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find domains that account for at least 0.2% of all events. These are the hot keys in any join on domain."""
    snapshot = Snapshot(spark, folder)
    return domains.find_heavy_hitter_domains(snapshot.raw(EVENTS), snapshot.directory)


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster domains by customer using shared event tracker and help-desk ids."""
    snapshot = Snapshot(spark, folder)
    return families.cluster_domains(
        *run_concurrently(
            spark, checkpointed, [_sightings(snapshot), snapshot.directory]
        )
    )


def recover_unmatched_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the likely account for each unmatched domain from the shortest path over shared organisation ids."""
    snapshot = Snapshot(spark, folder)
    return families.recover_domains(
        *run_concurrently(
            spark, checkpointed, [_sightings(snapshot), snapshot.directory]
        )
    )


def recovery_score_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts whose signals change when recovered domains are included (false positives and negatives)."""
    snapshot = Snapshot(spark, folder)
    directory = checkpointed(
        families.with_recovered_domains(
            snapshot.directory, recover_unmatched_domains(spark, folder)
        )
    )
    relinked_silver = snapshot.silver._replace(
        events=clean_events(snapshot.raw(EVENTS), directory, snapshot.as_of),
        tickets=clean_tickets(snapshot.raw(TICKETS), directory),
    )
    return score_changes(
        snapshot.scores, score_recent(relinked_silver, snapshot.as_of)
    ).drop("change_type")


def duplicate_account_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of accounts with near-duplicate names."""
    return duplicates.find_duplicate_pairs(Snapshot(spark, folder).accounts)


def duplicate_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each likely duplicate account to the canonical account that its group should be merged into."""
    return duplicates.find_duplicate_groups(Snapshot(spark, folder).accounts)
