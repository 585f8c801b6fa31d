"""Build the four silver tables.

The CRM, the product and the help desk share no common id, so events and tickets are joined to accounts on
e-mail domain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import days_until
from holdfast.functions.numbers import (
    any_of,
    clamp,
    null_if_negative,
    null_if_out_of_range,
)
from holdfast.functions.text import (
    clean_label,
    clean_name,
    email_domain,
    is_address,
    normalized,
    usable_domain,
)
from holdfast.operators.demand import split_by_key_frequency
from holdfast.operators.joins import lookup, semi_join, not_matching, union_all
from holdfast.operators.ranking import first_per_key
from holdfast.operators.repeats import build_duplicate_key_filter
from holdfast.operators.sifting import KeyBloomFilter, sift
from holdfast.schemas import ACCOUNTS, CONTRACTS, EVENTS, SOURCE_TABLES, TICKETS, Layer
from holdfast.sources.scratch import ScratchSpace

HEALTH_RANGE = (0, 100)
NPS_RANGE = (0, 10)
SATISFACTION_RANGE = (1, 5)

# Events that match on these raw columns are duplicates: the product retries an event under a new id.
EVENT_DEDUP_KEY = ("org_id", "user_id", "event_type", "event_date", "event_time")


@cache
def _apply_cleaning_rule(
    rule: Callable[[str], Column], *columns: str
) -> tuple[Column, ...]:
    """Apply a cleaning rule to each column. Cached because expressions are expensive to build from Python."""
    return tuple(rule(column).alias(column) for column in columns)


def has_any_null(columns: Iterable[str]) -> Column:
    return any_of(map(F.isnull, columns))


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(~has_any_null(columns))


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Clean the accounts that have a billing e-mail address and add its domain."""
    return drop_incomplete(
        accounts.filter(is_address("billing_email")), ACCOUNTS.needed
    ).select(
        "account_id",
        *_apply_cleaning_rule(clean_name, "company_name"),
        *_apply_cleaning_rule(normalized, "billing_email"),
        usable_domain("billing_email").alias("email_domain"),
        *_apply_cleaning_rule(
            clean_label, "segment", "industry", "country", "plan", "status"
        ),
        "employee_count",
        "mrr",
        *_apply_cleaning_rule(clean_name, "cs_owner"),
        "created_date",
        "last_qbr_date",
        "ingested_at",
        clamp(F.col("health_score"), *HEALTH_RANGE).alias("health_score"),
        null_if_out_of_range(F.col("nps_score"), *NPS_RANGE).alias("nps_score"),
    )


def has_valid_period() -> Column:
    """Return whether a contract ends after it starts, or null if either date is missing."""
    return F.col("end_date") > F.col("start_date")


def clean_contracts(contracts: DataFrame, as_of: date) -> DataFrame:
    """Clean the contracts that have a valid period and add the days until expiry."""
    return drop_incomplete(
        contracts.filter(has_valid_period()), CONTRACTS.needed
    ).select(
        "contract_id",
        "account_id",
        *_apply_cleaning_rule(clean_label, "plan"),
        "start_date",
        "end_date",
        "arr",
        *_apply_cleaning_rule(clean_label, "renewal_status", "payment_status"),
        "auto_renew",
        *_apply_cleaning_rule(clean_name, "contract_owner"),
        days_until("end_date", as_of).alias("days_until_expiry"),
        "ingested_at",
    )


def build_domain_lookup(accounts: DataFrame) -> DataFrame:
    """Map each domain in the silver accounts to a single account, and count the accounts that share it.

    The lowest account id is used. Deduplicating before the join prevents fan-out on public e-mail domains,
    which thousands of accounts may share.
    """
    return (
        accounts.filter(F.col("email_domain").isNotNull())
        .groupBy("email_domain")
        .agg(F.min("account_id").alias("account_id"), F.count("*").alias("accounts"))
    )


def join_accounts_by_domain(
    rows: DataFrame, email_col: str, domain_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``account_id`` by joining on the domain of ``email_col``.

    The lookup grows with the number of accounts, so broadcasting and skew handling are left to Spark.
    """
    domain_accounts = domain_lookup.select("email_domain", "account_id").filter(
        F.isnotnull("account_id")
    )
    with_domain = rows.withColumn("email_domain", email_domain(email_col))
    return lookup(with_domain, domain_accounts, "email_domain", how).drop(
        "email_domain"
    )


def is_past_event(as_of: date) -> Column:
    """Return whether an event is dated on or before ``as_of``. Later dates come from an incorrect clock."""
    return F.col("event_date") <= as_of


def _filter_past_events(events: DataFrame, as_of: date) -> DataFrame:
    return drop_incomplete(events.filter(is_past_event(as_of)), EVENTS.needed)


def filter_valid_events(
    events: DataFrame, domain_lookup: DataFrame, as_of: date
) -> DataFrame:
    """Return complete raw events up to ``as_of`` that match an account, including duplicates."""
    return join_accounts_by_domain(
        _filter_past_events(events, as_of), "admin_email", domain_lookup
    )


def latest_first_order() -> list[Column]:
    return [F.desc("ingested_at"), F.asc("event_id")]


@cache
def sort_prefix() -> Column:
    """Return a numeric prefix shared by an event's duplicates. Sorting on it first avoids most string comparisons.

    From high to low bits, it packs the date's 32-day block, a hash of the organisation and a hash of the full
    deduplication key. This clusters stored events by date for data skipping, and into runs that compress well.
    """
    date_block = F.shiftright(F.unix_date("event_date"), 5).cast("long")
    org_hash = F.shiftrightunsigned(F.xxhash64("org_id"), 64 - 26)
    key_hash = F.shiftrightunsigned(F.xxhash64(*EVENT_DEDUP_KEY), 64 - 26)
    return (
        F.shiftleft(date_block, 52)
        .bitwiseOR(F.shiftleft(org_hash, 26))
        .bitwiseOR(key_hash)
    )


def build_duplicate_filter(events: DataFrame) -> KeyBloomFilter:
    """Build a Bloom filter of duplicated raw event keys. It costs a key scan, but lets other events skip the sort."""
    return build_duplicate_key_filter([events], EVENT_DEDUP_KEY)


def deduplicate_events(
    events: DataFrame,
    duplicate_filter: KeyBloomFilter | None = None,
    filter_valid: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Deduplicate the raw events that pass ``filter_valid``, keeping the latest ingested, then the lowest id.

    With ``duplicate_filter`` from ``build_duplicate_filter``, only possible duplicates are shuffled and sorted. This
    is faster when reading all columns of the full history. Without it, there is a single scan that later filters
    can be pushed down to.
    """
    if duplicate_filter is None:
        return first_per_key(
            filter_valid(events),
            [sort_prefix(), *EVENT_DEDUP_KEY],
            latest_first_order(),
        )
    possible_duplicates, unique_events = duplicate_filter.sift(events, EVENT_DEDUP_KEY)
    return deduplicate_events(filter_valid(possible_duplicates)).unionByName(
        filter_valid(unique_events)
    )


def get_latest_valid_events(
    events: DataFrame,
    domain_lookup: DataFrame,
    as_of: date,
    duplicate_filter: KeyBloomFilter | None = None,
) -> DataFrame:
    """Return the deduplicated result of ``filter_valid_events``.

    With ``duplicate_filter``, the account join also avoids shuffling events. If the lookup is too large to
    broadcast, only the events of its less frequent domains are shuffled.
    """
    if duplicate_filter is None:
        return deduplicate_events(filter_valid_events(events, domain_lookup, as_of))
    domains = events.select(email_domain("admin_email").alias("email_domain"))
    hot_lookup, cold_lookup = split_by_key_frequency(
        domain_lookup.select("email_domain", "account_id"), domains
    )

    def filter_valid(rows: DataFrame) -> DataFrame:
        matched = filter_valid_events(rows, hot_lookup, as_of)
        if cold_lookup is None:
            return matched
        unmatched = join_accounts_by_domain(
            rows, "admin_email", hot_lookup, "left_anti"
        )
        return matched.unionByName(filter_valid_events(unmatched, cold_lookup, as_of))

    return deduplicate_events(events, duplicate_filter, filter_valid)


def silver_event_columns() -> list[Column | str]:
    """Return the silver projection for raw events that have been joined to their accounts."""
    return [
        "event_id",
        "account_id",
        F.col("org_id").alias("source_org_id"),
        *_apply_cleaning_rule(normalized, "admin_email"),
        *_apply_cleaning_rule(F.trim, "user_id"),
        *_apply_cleaning_rule(normalized, "event_type"),
        "event_date",
        "event_time",
        "session_id",
        *_apply_cleaning_rule(normalized, "platform"),
        *_apply_cleaning_rule(clean_label, "feature_module"),
        null_if_negative(F.col("duration_sec")).alias("duration_sec"),
        "ingested_at",
    ]


def clean_events(
    events: DataFrame,
    domain_lookup: DataFrame,
    as_of: date,
    duplicate_filter: KeyBloomFilter | None = None,
) -> DataFrame:
    """Filter, deduplicate and clean events. Filtering runs first so an invalid duplicate never replaces a valid one."""
    return get_latest_valid_events(
        events, domain_lookup, as_of, duplicate_filter
    ).select(*silver_event_columns())


def accounts_with_events(
    events: DataFrame, domain_lookup: DataFrame, as_of: date, scratch: ScratchSpace
) -> DataFrame:
    """Return the accounts that appear in ``clean_events``, without sorting the event history.

    Duplicates share an ``org_id``, so an organisation's only account cannot lose all its events to deduplication.
    Only the organisations of the few remaining accounts need to be deduplicated.
    """
    org_emails = (
        _filter_past_events(events, as_of).select("org_id", "admin_email").distinct()
    )
    org_accounts = scratch.keep(
        join_accounts_by_domain(org_emails, "admin_email", domain_lookup).select(
            "org_id", "account_id"
        )
    )
    unambiguous_accounts = (
        org_accounts.groupBy("org_id")
        .agg(
            F.min("account_id").alias("account_id"), F.max("account_id").alias("rival")
        )
        .filter(F.col("account_id") == F.col("rival"))
        .select("account_id")
    )
    ambiguous_orgs = scratch.keep(
        not_matching(org_accounts, unambiguous_accounts).select("org_id").distinct()
    )
    deduplicated = deduplicate_events(
        filter_valid_events(
            semi_join(sift(events, ambiguous_orgs).candidates, ambiguous_orgs),
            domain_lookup,
            as_of,
        )
    )
    return unambiguous_accounts.union(deduplicated.select("account_id")).distinct()


def clean_tickets(tickets: DataFrame, domain_lookup: DataFrame) -> DataFrame:
    """Return one cleaned row per ticket that matches an account."""
    return join_accounts_by_domain(
        drop_incomplete(tickets, TICKETS.needed), "requester_email", domain_lookup
    ).select(
        "ticket_id",
        "account_id",
        F.col("org_id").alias("source_org_id"),
        *_apply_cleaning_rule(normalized, "requester_email"),
        *_apply_cleaning_rule(clean_name, "subject"),
        *_apply_cleaning_rule(clean_label, "category", "priority", "status"),
        "created_date",
        "resolved_date",
        null_if_negative(F.col("resolution_days")).alias("resolution_days"),
        null_if_out_of_range(F.col("satisfaction"), *SATISFACTION_RANGE).alias(
            "satisfaction"
        ),
        *_apply_cleaning_rule(clean_name, "assigned_agent"),
        "reopened",
        "ingested_at",
    )


def build_silver_layer(bronze: Layer, as_of: date) -> Layer:
    """Build all four silver tables without writing them."""
    accounts = clean_accounts(bronze.accounts)
    domain_lookup = build_domain_lookup(accounts)
    return Layer(
        accounts,
        clean_contracts(bronze.contracts, as_of),
        clean_events(bronze.events, domain_lookup, as_of),
        clean_tickets(bronze.tickets, domain_lookup),
    )


def row_counts(layer: Layer) -> DataFrame:
    """Return each table's name (``tabela``) and row count (``registros``)."""
    return union_all(
        df.agg(F.lit(spec.name).alias("tabela"), F.count("*").alias("registros"))
        for spec, df in zip(SOURCE_TABLES, layer)
    )
