"""Data quality checks for the bronze layer, and bronze-to-silver reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.cleaning import silver
from holdfast.functions.dates import utc_date
from holdfast.functions.numbers import first_match, zero_if_null
from holdfast.functions.text import NULL_PLACEHOLDERS, is_address, normalized
from holdfast.operators.joins import not_matching, union_all
from holdfast.schemas import (
    ACCOUNTS,
    CONTRACTS,
    EVENTS,
    SOURCE_TABLES,
    TEXT,
    TICKETS,
    Layer,
    TableSpec,
)
from holdfast.session import bounded_tasks
from holdfast.sources.literal import literal_table
from holdfast.sources.scratch import checkpointed
from holdfast.sources.table import VersionedTable

KEPT = "kept"
LATE_DAYS, VERY_LATE_DAYS = 1, 7


def _sum_where(condition: Column, column: str) -> Column:
    return zero_if_null(F.sum(F.when(condition, F.col(column))))


def profile_text_columns(bronze: Layer) -> DataFrame:
    """Count nulls, placeholders and exact distinct values (raw and normalized) in every text column.

    Each table's values are scanned once, and normalization is applied per distinct value rather than per row.
    ID columns have one distinct value per row, so the task count scales with the row count.
    """
    group_cols = ["table_name", "column_name"]
    unpivoted_dfs = [
        df.withColumn("table_name", F.lit(spec.name))
        .unpivot("table_name", spec.columns_of(TEXT), "column_name", "raw")
        .withColumn("is_row", F.lit(True))
        for spec, df in zip(SOURCE_TABLES, bronze)
    ]
    names = (
        {"table_name": spec.name, "column_name": name}
        for spec in SOURCE_TABLES
        for name in spec.columns_of(TEXT)
    )
    all_text_columns = literal_table(
        bronze.accounts.sparkSession, names, dict.fromkeys(group_cols, TEXT)
    )
    value_counts = (
        union_all([*unpivoted_dfs, all_text_columns], fill=True)
        .groupBy(*group_cols, "raw")
        .agg(F.count("is_row").alias("rows"))
        .groupBy(*group_cols, normalized("raw").alias("clean"))
        .agg(F.sum("rows").alias("rows"), F.count("raw").alias("spellings"))
    )
    is_placeholder = F.col("clean").isin(*NULL_PLACEHOLDERS)
    profile = value_counts.groupBy(*group_cols).agg(
        F.sum("rows").alias("row_count"),
        _sum_where(F.isnull("clean"), "rows").alias("null_count"),
        _sum_where(is_placeholder, "rows").alias("junk_count"),
        F.sum("spellings").alias("distinct_raw"),
        F.count_if(~is_placeholder).alias("distinct_clean"),
    )
    with bounded_tasks(
        profile.sparkSession, union_all(df.select() for df in bronze).count()
    ):
        return checkpointed(profile)


def _with_drop_reason(rows: DataFrame, spec: TableSpec, **reasons: Column) -> DataFrame:
    reasons["incomplete"] = silver.has_any_null(spec.needed)
    return rows.withColumn(
        "reason",
        first_match((condition, reason) for reason, condition in reasons.items()),
    )


def _find_dropped_events(
    events: DataFrame, domain_lookup: DataFrame, as_of: date
) -> DataFrame:
    """Return dropped events with their drop reasons, scanning events and joining them to accounts only once.

    Retries are found by an anti-join against the deduplicated events, so no task processes all duplicates of an event.
    """
    flagged = _with_drop_reason(
        silver.join_accounts_by_domain(events, "admin_email", domain_lookup, "left"),
        EVENTS,
        bad_email=~is_address("admin_email"),
        no_date=F.isnull("event_date"),
        future_date=~silver.is_past_event(as_of),
        no_account=F.isnull("account_id"),
    )
    flagged = checkpointed(
        flagged.select("event_id", "ingested_at", *silver.EVENT_DEDUP_KEY, "reason")
    )
    deduplicated_ids = silver.deduplicate_events(
        flagged.filter(F.isnull("reason"))
    ).select("event_id")
    return not_matching(flagged, deduplicated_ids).fillna({"reason": "retry"})


def dropped_rows(bronze: Layer, as_of: date) -> DataFrame:
    """Return the table name, key and first matching drop reason of every bronze row excluded from silver."""
    domain_lookup = silver.build_domain_lookup(silver.clean_accounts(bronze.accounts))
    is_valid_period = silver.has_valid_period()
    tickets = silver.join_accounts_by_domain(
        bronze.tickets, "requester_email", domain_lookup, "left"
    )
    flagged = Layer(
        _with_drop_reason(
            bronze.accounts, ACCOUNTS, bad_email=~is_address("billing_email")
        ),
        _with_drop_reason(
            bronze.contracts,
            CONTRACTS,
            no_date=is_valid_period.isNull(),
            bad_period=~is_valid_period,
        ),
        _find_dropped_events(bronze.events, domain_lookup, as_of),
        _with_drop_reason(
            tickets,
            TICKETS,
            bad_email=~is_address("requester_email"),
            no_account=F.isnull("account_id"),
        ),
    )
    return union_all(
        df.select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).alias("record_key"),
            "reason",
        )
        for spec, df in zip(SOURCE_TABLES, flagged)
    ).filter(F.isnotnull("reason"))


def reconcile(bronze: Layer, as_of: date, quarantine: VersionedTable) -> DataFrame:
    """Write dropped rows to ``quarantine``, and count each table's rows by outcome (``kept`` or the drop reason)."""
    drop_counts = (
        quarantine.replace(dropped_rows(bronze, as_of))
        .groupBy("table_name", "reason")
        .count()
    )
    counts = [
        drop_counts.select("table_name", F.col("reason").alias("outcome"), "count"),
        drop_counts.select(
            "table_name", F.lit(KEPT).alias("outcome"), (-F.col("count")).alias("count")
        ),
        silver.row_counts(bronze)
        .toDF("table_name", "count")
        .withColumn("outcome", F.lit(KEPT)),
    ]
    outcome_counts = (
        union_all(counts)
        .groupBy("table_name", "outcome")
        .agg(F.sum("count").alias("row_count"))
    )
    return outcome_counts.filter(F.col("row_count") > 0)


def summarize_event_arrivals(events: DataFrame) -> DataFrame:
    """Count undated, future-dated, late-arriving and duplicate raw events per load date."""
    loaded_events = events.withColumn("load_date", utc_date("ingested_at"))
    first_arrivals = loaded_events.groupBy(*silver.EVENT_DEDUP_KEY).agg(
        F.min("load_date").alias("load_date")
    )
    first_arrival_counts = first_arrivals.groupBy("load_date").count()
    delay_days = F.datediff("load_date", "event_date")
    daily_stats = loaded_events.groupBy("load_date").agg(
        F.count("*").alias("events"),
        F.count_if(delay_days.isNull()).alias("undated"),
        F.count_if(delay_days < 0).alias("ahead"),
        F.count_if(delay_days > LATE_DAYS).alias("late"),
        F.count_if(delay_days > VERY_LATE_DAYS).alias("very_late"),
        F.max(delay_days).alias("max_delay_days"),
    )
    duplicate_count = F.col("events") - zero_if_null("count")
    return (
        daily_stats.join(first_arrival_counts, "load_date", "left")
        .withColumn("repeats", duplicate_count)
        .drop("count")
    )
