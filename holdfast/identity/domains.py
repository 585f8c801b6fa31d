"""Find e-mail domains that match no account, match several accounts, or have a disproportionate share of events.

Throughout this module, ``domain_lookup`` is the result of ``build_domain_lookup`` on the silver accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import zero_if_null
from holdfast.functions.text import NULL_PLACEHOLDERS, email_domain
from holdfast.operators.joins import lookup, not_matching, union_all
from holdfast.operators.similarity import find_one_edit_pairs
from holdfast.scoring.rules import DEFAULT_RULES, ScoringRules
from holdfast.scoring.signals import is_live


def _with_domain(addresses: DataFrame) -> DataFrame:
    """Add the domain of each ``address``, and drop the rows that have none."""
    return addresses.withColumn("email_domain", email_domain("address")).filter(
        ~F.col("email_domain").isin(*NULL_PLACEHOLDERS)
    )


def _activity_aggregates() -> list[Column]:
    return [
        F.sum("events").alias("events"),
        F.sum("tickets").alias("tickets"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def aggregate_domain_activity(
    raw_events: DataFrame, raw_tickets: DataFrame
) -> DataFrame:
    """Count raw events and tickets per organisation id and domain, with first-seen and last-seen dates.

    The two source systems have unrelated ids, so ``org`` is prefixed with the system name.
    """

    def aggregate_by_address(
        df: DataFrame, source_system: str, email_col: str, date_col: str
    ) -> DataFrame:
        counts = df.groupBy("org_id", F.col(email_col).alias("address")).agg(
            F.count("*").alias(source_system),
            F.min(date_col).alias("first_seen"),
            F.max(date_col).alias("last_seen"),
        )
        return counts.withColumn(
            "org", F.concat_ws(":", F.lit(source_system), "org_id")
        ).drop("org_id")

    address_counts = [
        aggregate_by_address(raw_events, "events", "admin_email", "event_date"),
        aggregate_by_address(raw_tickets, "tickets", "requester_email", "created_date"),
    ]
    activity = _with_domain(
        union_all(address_counts, fill=True).fillna({"events": 0, "tickets": 0})
    )
    return activity.groupBy("org", "email_domain").agg(*_activity_aggregates())


def unmatched_domains(
    domain_activity: DataFrame, domain_lookup: DataFrame
) -> DataFrame:
    """Return the domains that match no account, with the number of events and tickets dropped for each."""
    return not_matching(
        domain_activity.groupBy("email_domain").agg(*_activity_aggregates()),
        domain_lookup.select("email_domain"),
    )


def typo_matches(unmatched: DataFrame, domain_lookup: DataFrame) -> DataFrame:
    """For each unmatched domain, return every known domain at edit distance 1, with its account."""
    known_domains = domain_lookup.select(
        F.col("email_domain").alias("known_domain"), "account_id"
    )
    pairs = find_one_edit_pairs(
        unmatched.select("email_domain", "events", "tickets"),
        "email_domain",
        known_domains,
        "known_domain",
    )
    return pairs.select(
        "email_domain", "known_domain", "account_id", "events", "tickets"
    )


def shared_domains(
    accounts: DataFrame,
    domain_lookup: DataFrame,
    events: DataFrame,
    tickets: DataFrame,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Return accounts that share a domain. Live ones are ``starved`` if its events are attributed to another."""
    shared = domain_lookup.filter(F.col("accounts") > 1).withColumnsRenamed(
        {"accounts": "domain_accounts"}
    )
    for count_col, df in {"domain_events": events, "domain_tickets": tickets}.items():
        shared = shared.join(
            df.groupBy("account_id").agg(F.count("*").alias(count_col)),
            "account_id",
            "left",
        )
    is_attributed_elsewhere = (F.col("account_id") != F.col("credited_account_id")) & (
        F.col("domain_events") > 0
    )
    return lookup(
        accounts,
        shared.withColumnRenamed("account_id", "credited_account_id"),
        "email_domain",
    ).select(
        "account_id",
        "email_domain",
        "status",
        "domain_accounts",
        "credited_account_id",
        zero_if_null("domain_events").alias("domain_events"),
        zero_if_null("domain_tickets").alias("domain_tickets"),
        (is_live(rules) & is_attributed_elsewhere).eqNullSafe(True).alias("starved"),
    )


def org_crosswalk(events: DataFrame, tickets: DataFrame) -> DataFrame:
    """Map each product and help desk organisation id to the account with the most silver rows for that id."""
    org_key = ["source_system", "source_org_id"]
    org_accounts = union_all(
        df.select(
            F.lit(source_system).alias("source_system"),
            F.col("source_org_id").cast("string"),
            "account_id",
        )
        for source_system, df in {"events": events, "tickets": tickets}.items()
    )
    return (
        org_accounts.groupBy(*org_key, "account_id")
        .count()
        .groupBy(*org_key)
        .agg(
            F.min(F.struct(-F.col("count"), "account_id"))["account_id"].alias(
                "account_id"
            ),
            F.max("count").alias("account_rows"),
            F.sum("count").alias("row_count"),
            F.count("*").alias("accounts"),
        )
    )


def find_heavy_hitter_domains(
    raw_events: DataFrame, domain_lookup: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Return the domains with at least ``1 / share_denominator`` of the raw events, and their account counts.

    Partial aggregation makes exact counts as cheap as a sketch. At most ``share_denominator`` domains can qualify,
    so only that many counts and the grand total are moved to a single partition.
    """
    address_counts = raw_events.groupBy(F.col("admin_email").alias("address")).count()
    top_domains = (
        _with_domain(address_counts)
        .rollup("email_domain")
        .agg(F.sum("count").alias("events_estimate"))
        .orderBy(F.desc("events_estimate"), F.asc_nulls_first("email_domain"))
        .limit(share_denominator + 1)
        .withColumn("total", F.max("events_estimate").over(Window.partitionBy()))
    )
    heavy_hitters = top_domains.filter(
        F.isnotnull("email_domain")
        & (F.col("events_estimate") * share_denominator >= F.col("total"))
    )
    return heavy_hitters.join(domain_lookup, "email_domain", "left").select(
        "email_domain", "events_estimate", zero_if_null("accounts").alias("accounts")
    )
