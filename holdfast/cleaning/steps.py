"""Run individual cleaning rules on a snapshot directory to inspect their effect on the raw data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.cleaning import silver
from holdfast.functions import numbers, text
from holdfast.functions.dates import days_until
from holdfast.operators.joins import lookup, union_all
from holdfast.schemas import (
    ACCOUNTS,
    CONTRACTS,
    EVENTS,
    SOURCE_TABLES,
    TICKETS,
    TableSpec,
)
from holdfast.snapshot import Snapshot

_EMAIL_COLUMNS = {
    ACCOUNTS: ["billing_email"],
    EVENTS: ["admin_email"],
    TICKETS: ["requester_email"],
}


def _profile_rule(
    snapshot: Snapshot,
    rule: Callable[[Column], Column],
    columns: Mapping[TableSpec, Sequence[str]],
) -> DataFrame:
    """Return each distinct raw value in the columns, with its row count and the rule's ``result``."""
    raw_values = union_all(
        snapshot.raw(spec)
        .withColumn("table_name", F.lit(spec.name))
        .unpivot("table_name", names, "column_name", "raw")
        for spec, names in columns.items()
    )
    value_counts = raw_values.groupBy("table_name", "column_name", "raw").agg(
        F.count("*").alias("row_count")
    )
    return value_counts.withColumn("result", rule(F.col("raw")))


def cleaned_names(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile names and subjects before and after trimming and replacing placeholders with null."""
    columns = {
        ACCOUNTS: ["company_name", "cs_owner"],
        CONTRACTS: ["contract_owner"],
        TICKETS: ["subject", "assigned_agent"],
    }
    return _profile_rule(Snapshot(spark, snapshot_dir), text.clean_name, columns)


def normalized_codes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile event types and platforms before and after trimming and lower-casing."""
    return _profile_rule(
        Snapshot(spark, snapshot_dir),
        text.normalized,
        {EVENTS: ["event_type", "platform"]},
    )


def title_cased_labels(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile categorical values before and after conversion to title-cased labels."""
    columns = {
        ACCOUNTS: ["segment", "industry", "country", "plan", "status"],
        CONTRACTS: ["plan", "renewal_status", "payment_status"],
        EVENTS: ["feature_module"],
        TICKETS: ["category", "priority", "status"],
    }
    return _profile_rule(Snapshot(spark, snapshot_dir), text.clean_label, columns)


def address_domains(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return every e-mail address in the three source systems with its extracted domain."""
    return _profile_rule(
        Snapshot(spark, snapshot_dir), text.email_domain, _EMAIL_COLUMNS
    )


def usable_addresses(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the e-mail addresses that pass validation, with their row counts."""
    return (
        _profile_rule(Snapshot(spark, snapshot_dir), text.is_address, _EMAIL_COLUMNS)
        .filter("result")
        .drop("result")
    )


def clamped_health(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile health scores before and after clamping to the valid range."""
    snapshot = Snapshot(spark, snapshot_dir)
    return _profile_rule(
        snapshot,
        lambda score: numbers.clamp(score, *silver.HEALTH_RANGE),
        {ACCOUNTS: ["health_score"]},
    )


def checked_ratings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile NPS and satisfaction ratings before and after replacing out-of-range values with null."""
    snapshot = Snapshot(spark, snapshot_dir)
    nps = _profile_rule(
        snapshot,
        lambda rating: numbers.null_if_out_of_range(rating, *silver.NPS_RANGE),
        {ACCOUNTS: ["nps_score"]},
    )
    satisfaction = _profile_rule(
        snapshot,
        lambda rating: numbers.null_if_out_of_range(rating, *silver.SATISFACTION_RANGE),
        {TICKETS: ["satisfaction"]},
    )
    return nps.unionByName(satisfaction)


def checked_durations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile event durations and resolution times before and after replacing negative values with null."""
    columns = {EVENTS: ["duration_sec"], TICKETS: ["resolution_days"]}
    return _profile_rule(
        Snapshot(spark, snapshot_dir), numbers.null_if_negative, columns
    )


def complete_rows(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the table name and key of every raw row with no nulls in the columns that silver requires."""
    return union_all(
        silver.drop_incomplete(df, spec.needed)
        .select(F.lit(spec.name), spec.key)
        .toDF("table_name", "record_key")
        for spec, df in zip(SOURCE_TABLES, Snapshot(spark, snapshot_dir).bronze)
    )


def possible_contracts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the raw contracts that end after they start."""
    return (
        Snapshot(spark, snapshot_dir).raw(CONTRACTS).filter(silver.has_valid_period())
    )


def contract_expiries(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the days until each raw contract expires, negative if it already has."""
    snapshot = Snapshot(spark, snapshot_dir)
    days_left = days_until("end_date", snapshot.as_of).alias("days_until_expiry")
    return snapshot.raw(CONTRACTS).select("contract_id", "end_date", days_left)


def past_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the raw events dated on or before the as-of date."""
    snapshot = Snapshot(spark, snapshot_dir)
    return snapshot.raw(EVENTS).filter(silver.is_past_event(snapshot.as_of))


def linked_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Inner-join raw events to their accounts, including duplicates and future-dated events."""
    snapshot = Snapshot(spark, snapshot_dir)
    matched = silver.join_accounts_by_domain(
        snapshot.raw(EVENTS), "admin_email", snapshot.directory
    )
    return matched.select("event_id", "admin_email", "account_id")


def linked_tickets(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Inner-join raw tickets to their accounts."""
    snapshot = Snapshot(spark, snapshot_dir)
    matched = silver.join_accounts_by_domain(
        snapshot.raw(TICKETS), "requester_email", snapshot.directory
    )
    return matched.select("ticket_id", "requester_email", "account_id")


def distinct_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the latest record of every raw event, whether or not it matches an account."""
    events = Snapshot(spark, snapshot_dir).raw(EVENTS)
    return silver.deduplicate_events(events, silver.build_duplicate_filter(events))


def ticket_claims(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return one row per matched ticket, with its assigned account and the number of accounts sharing its domain."""
    snapshot = Snapshot(spark, snapshot_dir)
    tickets = snapshot.raw(TICKETS).withColumn(
        "email_domain", text.email_domain("requester_email")
    )
    return lookup(tickets, snapshot.directory, "email_domain").select(
        "ticket_id", "org_id", "account_id", "accounts"
    )
