"""Compare each job's output with an independent SQL reference implementation."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.definitions import DEFINITIONS
from holdfast.scoring.rules import SIGNALS
from tests.catalogue import ALL_DEFINITIONS, running
from tests.support import assert_same_rows, run_reference_sql, collect_tuples

LOAD_QUERY_BY_TABLE = {
    "crm_accounts": "load_accounts",
    "crm_contracts": "load_contracts",
    "user_activity_events": "load_events",
    "support_tickets": "load_tickets",
}


@pytest.fixture(scope="module")
def results(request, spark, snapshot):
    with running(
        request, lambda name: ALL_DEFINITIONS[name](spark, snapshot).toArrow()
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def loaded(snapshot):
    """Return the expected bronze tables after all deliveries, computed by the reference SQL."""
    return {
        table: run_reference_sql(definition, snapshot)
        for table, definition in LOAD_QUERY_BY_TABLE.items()
    }


@pytest.mark.parametrize("name", sorted(ALL_DEFINITIONS.keys() & DEFINITIONS.keys()))
def test_result_matches_sql(results, snapshot, name):
    assert_same_rows(results[name].result(), run_reference_sql(name, snapshot))


@pytest.mark.parametrize(
    "name, definition, free_column",
    [
        ("churn_score", "gold_scores", "scored_at"),
        ("ingest_exports", "load_audit", "message"),
        ("alert_outbox", "alert_messages", "body"),
    ],
)
def test_result_matches_sql_ignoring_one_column(
    results, snapshot, name, definition, free_column
):
    assert_same_rows(
        results[name].result().drop_columns(free_column),
        run_reference_sql(definition, snapshot),
    )


@pytest.mark.parametrize(
    "name, definition, free_column",
    [
        ("exports_to_scores", "gold_scores", "scored_at"),
        ("exports_to_alerts", "alert_messages", "body"),
    ],
)
def test_end_to_end_run_matches_sql_on_loaded_tables(
    results, snapshot, loaded, name, definition, free_column
):
    assert_same_rows(
        results[name].result().drop_columns(free_column),
        run_reference_sql(definition, snapshot, **loaded),
    )


def score_differences(snapshot, **changed_tables):
    old_scores, new_scores = (
        {
            row[0]: row[1:]
            for row in collect_tuples(
                gold, "account_id", "churn_score", "risk_level", *SIGNALS
            )
        }
        for gold in (
            run_reference_sql("gold_scores", snapshot),
            run_reference_sql("gold_scores", snapshot, **changed_tables),
        )
    )
    for key in sorted(old_scores.keys() | new_scores.keys()):
        before = old_scores.get(key, (None, None))
        after = new_scores.get(key, (None, None))
        if before != after:
            change_type = (
                "added"
                if key not in old_scores
                else "removed" if key not in new_scores else "changed"
            )
            yield key, change_type, before[0], after[0], before[1], after[1]


@pytest.mark.parametrize("name", ["incremental_rescore"])
def test_incremental_rescore_matches_diff_of_full_scoring_runs(
    results, snapshot, loaded, name
):
    assert sorted(collect_tuples(results[name].result())) == list(
        score_differences(snapshot, **loaded)
    )


@pytest.mark.parametrize("name", ["recovery_score_changes"])
def test_domain_recovery_matches_rescoring_with_corrected_emails(
    results, snapshot, name
):
    domain_by_account = dict(
        collect_tuples(
            run_reference_sql("known_domains", snapshot), "account_id", "email_domain"
        )
    )
    recovered = collect_tuples(
        run_reference_sql("recover_unmatched_domains", snapshot),
        "email_domain",
        "account_id",
    )
    corrected_email_by_domain = {
        domain: f"x@{domain_by_account[key]}@" for domain, key in recovered if key
    }
    domain_by_email = dict(
        collect_tuples(run_reference_sql("address_domains", snapshot), "raw", "result")
    )
    corrected_tables = {}
    for table_name, column in (
        ("user_activity_events", "admin_email"),
        ("support_tickets", "requester_email"),
    ):
        table = pq.read_table(f"{snapshot}/{table_name}.parquet")
        emails = [
            corrected_email_by_domain.get(domain_by_email[email], email)
            for email in table[column].to_pylist()
        ]
        corrected_tables[table_name] = table.drop_columns(column).append_column(
            column, pa.array(emails)
        )
    expected = [
        (key, *values)
        for key, _, *values in score_differences(snapshot, **corrected_tables)
    ]
    assert sorted(collect_tuples(results[name].result())) == expected


@pytest.mark.parametrize("name", ["upserted_accounts"])
def test_upserted_accounts_match_new_and_changed_rows(results, snapshot, name):
    assert_same_rows(
        results[name].result(),
        run_reference_sql(
            "load_accounts", snapshot, "FROM result EXCEPT FROM crm_accounts"
        ),
    )


@pytest.mark.parametrize("name", ["refresh_layers"])
def test_refresh_writes_every_table(results, snapshot, name):
    tables = [
        "silver_accounts",
        "silver_contracts",
        "silver_events",
        "silver_tickets",
        "gold_scores",
    ]
    counts_query = (
        "SELECT count(*) AS n, count(DISTINCT account_id) AS accounts FROM result"
    )
    expected = [
        (step, *collect_tuples(run_reference_sql(table, snapshot, counts_query))[0])
        for step, table in enumerate(tables, 1)
    ]
    assert (
        sorted(
            collect_tuples(
                results[name].result(), "step_no", "row_count", "account_count"
            )
        )
        == expected
    )


@pytest.mark.parametrize("name", ["approx_active_users"])
def test_approx_user_counts_are_within_tolerance(results, snapshot, name):
    query = """SELECT account_id, days, count(DISTINCT user_id) AS users
               FROM (SELECT *, unnest([30, 60, 90]) AS days FROM result)
               WHERE event_date >= DATE '2024-03-31' - days GROUP BY ALL HAVING users > 0"""
    exact_counts = {
        row[:2]: row[2]
        for row in collect_tuples(run_reference_sql("silver_events", snapshot, query))
    }
    estimates = {row[:2]: row[2] for row in collect_tuples(results[name].result())}
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - user_count) <= max(1, 0.05 * user_count)
        for key, user_count in exact_counts.items()
    )


@pytest.mark.parametrize("name", ["approx_duration_quantiles"])
def test_approx_quantile_rank_error_is_within_half_a_percent(results, snapshot, name):
    query = """SELECT feature_module, platform, list(duration_sec ORDER BY duration_sec) AS durations
                FROM result WHERE duration_sec IS NOT NULL GROUP BY ALL"""
    durations_by_group = {
        row[:2]: row[2]
        for row in collect_tuples(run_reference_sql("silver_events", snapshot, query))
    }
    rows = collect_tuples(results[name].result())
    assert {row[:2]: row[2] for row in rows} == {
        key: len(durations) for key, durations in durations_by_group.items()
    }
    for module, platform, count, *estimates in rows:
        for permille, estimate in zip((500, 900, 990), estimates):
            min_rank = (permille - 5) * count // 1000
            max_rank = -(-(permille + 5) * count // 1000)
            assert (
                estimate
                in durations_by_group[module, platform][max(min_rank, 1) - 1 : max_rank]
            )


PRIORITY_SORT_KEYS = [
    ("churn_score", "descending", "at_start"),
    ("mrr", "descending", "at_start"),
]
