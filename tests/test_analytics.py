"""Boundary tests for the analytics queries, using multi-partition inputs and hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from holdfast.analytics import contracts, outcomes, queries, support, usage
from holdfast.schemas import ACCOUNTS, OUTCOMES_SCHEMA
from holdfast.scoring.rules import SIGNALS
from tests.support import (
    AS_OF,
    account,
    days_ago,
    make_df,
    collect_tuples,
    write_snapshot,
)

EVENTS_SCHEMA = "account_id string, user_id string, event_date date"


@pytest.fixture
def table(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return lambda schema, rows: make_df(spark, schema, rows).repartition(4)


def test_correlation_is_null_for_constant_variables(spark, table, tmp_path):
    accounts = [account(str(index), health_score=index % 100) for index in range(412)]
    labels = [{"account_id": row["account_id"], "churned": True} for row in accounts]
    write_snapshot(tmp_path, account_outcomes=labels)
    table(ACCOUNTS.schema, accounts).write.parquet(
        str(tmp_path / "crm_accounts.parquet"), mode="overwrite"
    )
    rows = collect_tuples(queries.signal_correlation(spark, str(tmp_path)))
    assert len(rows) == 15 and {row[2] for row in rows} == {412}
    ((variable_a, variable_b, _, correlation),) = (
        row for row in rows if row[3] is not None
    )
    assert (variable_a, variable_b) == (
        "churn_score",
        "sinal_crm",
    ) and 1 - 1e-12 < correlation <= 1


def test_outcome_correlation_is_null_for_variable_constant_on_labelled_rows(table):
    scores_df = table(
        "account_id string, churn_score int", [("a", 1), ("b", 2), ("c", 3), ("d", 9)]
    )
    scores_df = scores_df.withColumns(
        dict.fromkeys(SIGNALS, (F.col("account_id") == "d").cast("int"))
    )
    outcomes_df = table(
        OUTCOMES_SCHEMA, [("a", False, None), ("b", False, None), ("c", True, None)]
    )
    correlations = {
        row[:2]: row[2:]
        for row in collect_tuples(outcomes.signal_correlation(scores_df, outcomes_df))
    }
    assert correlations["churned", "sinal_crm"] == (3, None)
    assert correlations["churn_score", "churned"] == (3, pytest.approx(3**0.5 / 2))


def test_censored_account_stays_in_risk_set_on_censoring_date(table):
    outcome_rows = [
        ("a", True, days_ago(-1)),
        ("b", False, days_ago(-1)),
        ("c", False, days_ago(-3)),
        ("d", True, days_ago(-5)),
    ]
    outcomes_df = table(
        OUTCOMES_SCHEMA, [*outcome_rows, ("e", True, AS_OF), ("f", None, days_ago(-2))]
    )
    scores_df = table(
        "account_id string, risk_level string", [(key, "Alto") for key in "abcdef"]
    )
    assert sorted(
        collect_tuples(outcomes.retention_curves(scores_df, outcomes_df, AS_OF))
    ) == [
        ("Alto", 1, 4, 1, 1, 0.75),
        ("Alto", 3, 2, 0, 1, 0.75),
        ("Alto", 5, 1, 1, 0, 0.0),
    ]


def test_backtest_threshold_is_inclusive(table):
    rows = [
        ("a", 60, None),
        ("b", 60, Decimal(7)),
        ("c", 59, Decimal("2.50")),
        ("d", 90, Decimal(1)),
    ]
    scores_df = table("account_id string, churn_score int, mrr decimal(10,2)", rows)
    outcomes_df = table(
        OUTCOMES_SCHEMA,
        [("a", True, None), ("b", False, None), ("c", True, None), ("d", None, None)],
    )
    assert sorted(collect_tuples(outcomes.score_backtest(scores_df, outcomes_df))) == [
        (59, 3, 2, Decimal("66.7"), 100, Decimal("2.50")),
        (60, 2, 1, 50, 50, 0),
    ]


def test_rolling_active_user_windows_span_7_and_31_days(table):
    days_ago_by_user = {"a": 31, "b": 30, "c": 7, "d": 6, "D": 0, None: 0}
    events_df = table(
        EVENTS_SCHEMA,
        [("x", user, days_ago(age)) for user, age in days_ago_by_user.items()]
        + [("x", "D", days_ago(6))],
    )
    active_users_df = usage.rolling_active_users(events_df)
    assert sorted(
        collect_tuples(
            active_users_df, "event_date", "events", "users_1d", "users_7d", "users_30d"
        )
    )[-2:] == [
        (days_ago(6), 2, 2, 3, 5),
        (AS_OF, 2, 1, 2, 4),
    ]


def test_cohort_weeks_start_on_monday(table):
    activity = [
        ("x", "u", 10),
        ("x", "u", 11),
        ("y", "u", 4),
        ("y", "u", 25),
        ("x", "v", 4),
        ("x", "w", 11),
    ]
    activity.append(("x", None, 4))
    events_df = table(
        EVENTS_SCHEMA,
        [(account_id, user, date(2024, 3, day)) for account_id, user, day in activity],
    )
    assert sorted(collect_tuples(usage.cohort_retention(events_df))) == [
        (date(2024, 3, 4), 0, 3, 3, 100),
        (date(2024, 3, 4), 1, 3, 1, Decimal("33.3")),
        (date(2024, 3, 4), 3, 3, 1, Decimal("33.3")),
        (date(2024, 3, 11), 0, 1, 1, 100),
    ]


def test_usage_drop_requires_minimum_baseline_and_decline_over_half(table):
    event_counts = {
        "half": (32, 2),
        "below": (33, 2),
        "silent": (24, 0),
        "small": (23, 0),
    }
    rows = [
        (key, "u", days_ago(age))
        for key, counts in event_counts.items()
        for age in [7] * counts[0] + [6] * counts[1]
    ]
    assert sorted(
        collect_tuples(usage.usage_drop_weeks(table(EVENTS_SCHEMA, rows), AS_OF))
    ) == [
        ("below", days_ago(6), 2, 33, Decimal("-51.5")),
        ("silent", days_ago(6), 0, 24, -100),
    ]


def test_backlog_includes_old_tickets_and_excludes_tickets_resolved_that_day(table):
    window_start = date(2024, 1, 1)
    dates = [
        (days_ago(900), None),
        (days_ago(91), window_start),
        (window_start, window_start),
        (AS_OF, days_ago(-1)),
        (days_ago(5), days_ago(6)),
        (None, None),
    ]
    tickets_df = table(
        "priority string, created_date date, resolved_date date",
        [(None, *pair) for pair in dates],
    )
    backlog = sorted(
        collect_tuples(
            support.ticket_backlog_daily(tickets_df, AS_OF),
            "backlog_date",
            "opened",
            "resolved",
            "backlog",
        )
    )
    assert (len(backlog), backlog[0], backlog[-1]) == (
        91,
        (window_start, 1, 2, 1),
        (AS_OF, 1, 0, 2),
    )
    assert {row[1:] for row in backlog[1:-1]} == {(0, 0, 1)}


def test_resolution_percentiles_use_nearest_rank(table):
    resolved_rows = [
        ("Bug", None, days, days == 0, rating)
        for days, rating in zip(range(10), [1, 1, 1, 2, *[None] * 6])
    ]
    schema = "category string, priority string, resolution_days int, reopened boolean, satisfaction int"
    tickets_df = table(
        schema,
        [
            *resolved_rows,
            ("Bug", None, None, None, None),
            ("Other", "Low", None, True, None),
        ],
    )
    assert sorted(collect_tuples(support.resolution_stats(tickets_df))) == [
        ("Bug", None, 11, 1, 10, 4, 8, Decimal("1.3")),
        ("Other", "Low", 1, 1, 0, None, None, None),
    ]


def test_ticket_usage_windows_span_14_days_excluding_created_date(table):
    rows = [
        ("t", "x", "High", days_ago(20)),
        ("edge", "y", "Critical", days_ago(14)),
        ("new", "x", "High", days_ago(13)),
    ]
    tickets_df = table(
        "ticket_id string, account_id string, priority string, created_date date", rows
    )
    events_df = table(
        EVENTS_SCHEMA,
        [("x", "u", days_ago(age)) for age in (35, 34, 34, 20, 19, 6, 6, 5)]
        + [("y", "u", days_ago(14))],
    )
    result_df = support.usage_around_critical_tickets(tickets_df, events_df, AS_OF)
    assert sorted(
        collect_tuples(
            result_df, "ticket_id", "events_before", "events_after", "last_active_date"
        )
    ) == [
        ("edge", 0, 0, None),
        ("t", 2, 3, days_ago(34)),
    ]


def test_revenue_movements_use_contracts_active_at_month_end(table):
    terms = [
        ("back", "2023-10-31", "2023-11-29", 100),
        ("back", "2024-01-01", "2099-12-31", 40),
        ("grows", "2023-10-05", "2023-12-31", 10),
        ("grows", "2024-01-01", "2024-12-31", 10),
        ("grows", "2024-01-15", "2024-02-29", 5),
        ("brief", "2023-09-02", "2023-09-29", 999),
        ("refund", "2023-01-01", "2024-12-31", -7),
    ]
    rows = [
        (key, date.fromisoformat(start), date.fromisoformat(end), Decimal(arr))
        for key, start, end, arr in terms
    ]
    contracts_df = table(
        "account_id string, start_date date, end_date date, arr decimal(10,2)", rows
    )
    assert sorted(collect_tuples(contracts.revenue_movements(contracts_df, AS_OF))) == [
        (date(2023, 10, 1), 0, 110, 0, 0, 0, 0, 110, 0, 0),
        (date(2023, 11, 1), 110, 0, 0, 0, 0, 100, 10, 2, 1),
        (date(2023, 12, 1), 10, 0, 0, 0, 0, 0, 10, 1, 0),
        (date(2024, 1, 1), 10, 0, 40, 5, 0, 0, 55, 1, 0),
        (date(2024, 2, 1), 55, 0, 0, 0, 0, 0, 55, 2, 0),
        (date(2024, 3, 1), 55, 0, 0, 0, 5, 0, 50, 2, 0),
    ]
