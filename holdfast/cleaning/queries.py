"""Queries that build the silver tables from a snapshot folder. Each table is fully overwritten, then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.cleaning.silver import clean_events, build_duplicate_filter, row_counts
from holdfast.schemas import ACCOUNTS, CONTRACTS, EVENTS, TICKETS
from holdfast.snapshot import Snapshot
from holdfast.sources.lakehouse import Lakehouse


def silver_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver account dimension, with normalized labels, in-range ratings and a domain join key."""
    return (
        Lakehouse.fresh(spark)
        .silver(ACCOUNTS)
        .replace(Snapshot(spark, folder).accounts)
    )


def silver_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Write contracts that have valid dates to silver, with normalized statuses and days until expiry."""
    return (
        Lakehouse.fresh(spark)
        .silver(CONTRACTS)
        .replace(Snapshot(spark, folder).contracts)
    )


def silver_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid, deduplicated usage events to silver, linked to accounts by email address."""
    data = Snapshot(spark, folder)
    events = clean_events(
        data.raw(EVENTS),
        data.directory,
        data.as_of,
        build_duplicate_filter(data.raw(EVENTS)),
    )
    return Lakehouse.fresh(spark).silver(EVENTS).replace(events)


def silver_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Write support tickets to silver, linked to accounts by requester email, with cleaned labels and ratings."""
    return (
        Lakehouse.fresh(spark).silver(TICKETS).replace(Snapshot(spark, folder).tickets)
    )


def silver_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each silver table as a sanity check on a refresh."""
    return row_counts(Snapshot(spark, folder).silver)
