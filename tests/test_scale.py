"""Query plan tests that check whether jobs scale to very large tables."""

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from holdfast.cleaning import silver, steps
from holdfast.identity import domains, duplicates
from holdfast.operators import graph, similarity
from holdfast.plans import rescore
from holdfast.quality import checks
from holdfast.schemas import ACCOUNTS, EVENTS, TICKETS
from holdfast.scoring import gold
from holdfast.scoring.rules import DEFAULT_RULES
from holdfast.snapshot import Snapshot
from holdfast.sources.scratch import ScratchSpace, checkpointed, materialize
from holdfast.streaming.job import with_missing_columns
from tests.catalogue import QUERIES
from tests.support import (
    AS_OF,
    account,
    make_event,
    final_plan,
    make_df,
    collect_tuples,
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_pushes_down_date_filter_and_prunes_columns(spark, snapshot, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    (scan,) = re.findall(
        r"FileScan parquet \[event_id.*",
        get_physical_plan(QUERIES["revenue_at_risk"](spark, snapshot)),
    )
    assert "GreaterThanOrEqual(event_date,2024-01-31)" in scan
    assert "session_id" not in scan and "feature_module" not in scan


def test_events_are_partially_deduplicated_before_shuffle(spark, snapshot):
    plan = get_physical_plan(Snapshot(spark, snapshot).events)
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.fixture
def stored_plans(monkeypatch):
    """Record the query plan and row count of each intermediate result, in materialization order."""
    plans, original_keep = [], ScratchSpace.keep

    def with_plan_recording(store_fn):
        def wrapper(*args):
            plans.append((final_plan(args[-1]), args[-1].count()))
            return store_fn(*args)

        return wrapper

    monkeypatch.setattr(ScratchSpace, "keep", with_plan_recording(original_keep))
    for module in (gold, checks):
        monkeypatch.setattr(module, "checkpointed", with_plan_recording(checkpointed))
    return plans


def test_gold_table_sorts_only_recent_events_and_events_of_ambiguous_customers(
    spark, snapshot, settings, stored_plans
):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    QUERIES["churn_score"](spark, snapshot)
    sorted_scans = re.findall(
        r"(?s)WindowGroupLimit[^\n]*Partial.*?FileScan[^\n]*", stored_plans[-1][0]
    )
    scan_filters = [
        ("GreaterThanOrEqual(event_date,2024-01-31)" in scan, "LeftSemi" in scan)
        for scan in sorted_scans
    ]
    assert scan_filters == [(True, False), (False, True)]


def test_only_high_risk_accounts_are_materialized_for_ranking(
    spark, snapshot, stored_plans
):
    high_risk_count = QUERIES["high_risk_accounts"](spark, snapshot).count()
    assert [row_count for _, row_count in stored_plans] == [high_risk_count]


def test_dropped_rows_scans_events_once(spark, snapshot, stored_plans):
    dropped_df = checks.dropped_rows(Snapshot(spark, snapshot).bronze, AS_OF)
    assert (stored_plans[0][0] + get_physical_plan(dropped_df)).count(
        "FileScan parquet [event_id"
    ) == 1


def test_nearest_source_search_prunes_resolved_groups(spark, stored_plans):
    chain_df = make_df(
        spark,
        "group int, node int",
        [(edge, edge + offset) for edge in range(4) for offset in (0, 1)],
    )
    graph.find_nearest_sources(
        chain_df, make_df(spark, "node int, label string", [(0, "a")])
    )
    assert [row_count for _, row_count in stored_plans] == [7, 5, 3, 1, 0]


@pytest.fixture
def hot_rows(spark, settings):
    """Return a DataFrame with a third of its rows on key 0, scaling Spark's default skew settings down to its size."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(0, 60_000, 1, 8).select(
        F.xxhash64("id").alias("id"), key.alias("key")
    )


def test_domain_join_handles_skew_when_lookup_is_too_large_to_broadcast(
    spark, hot_rows
):
    domain_lookup = silver.build_domain_lookup(
        silver.clean_accounts(
            make_df(spark, ACCOUNTS.schema, [account(str(i)) for i in range(1000)])
        )
    )
    events = hot_rows.select(
        *(F.col("id").cast("string").alias(name) for name in ("event_id", "org_id")),
        F.format_string("a@%s.example", "key").alias("admin_email"),
        F.lit(AS_OF).alias("event_date"),
    )
    per_account_df = (
        silver.join_accounts_by_domain(events, "admin_email", domain_lookup)
        .groupBy("account_id")
        .agg(F.max("event_id"))
    )
    assert "SortMergeJoin(skew=true)" in final_plan(per_account_df)
    assert "SortMergeJoin(skew=true)" in final_plan(
        silver.clean_events(with_missing_columns(events, EVENTS), domain_lookup, AS_OF)
    )


@pytest.mark.parametrize("columns", [("node", "group"), ("group", "node")])
def test_graph_search_handles_skewed_group_or_node(
    hot_rows, stored_plans, columns, tmp_path
):
    memberships = materialize(hot_rows.toDF(*columns), str(tmp_path / "memberships"))
    graph.find_nearest_sources(
        memberships,
        checkpointed(memberships.limit(2).select("node", F.lit("a").alias("label"))),
    )
    assert "skew=true" in stored_plans[0][0]


def test_token_frequency_sort_handles_skewed_token(hot_rows):
    token_sets = hot_rows.select("id", F.array("key").alias("tokens"))
    assert "skew=true" in final_plan(similarity._sort_tokens_by_frequency(token_sets))


def test_similarity_join_handles_skewed_signature(hot_rows):
    two_token_sets = hot_rows.select("id", F.array("id", "key").alias("tokens"))
    one_token_sets = hot_rows.filter(F.col("key") == 1).select(
        -F.col("id"), F.array("id")
    )
    plan = final_plan(
        similarity.find_similar_sets(
            two_token_sets.union(one_token_sets), Fraction(1, 2)
        )
    )
    assert re.search(r"SortMergeJoin\(skew=true\) \[signature", plan)


def test_ticket_to_account_join_handles_skewed_domain(spark, hot_rows, tmp_path):
    accounts = make_df(spark, ACCOUNTS.schema, [account(str(i)) for i in range(1000)])
    tickets = hot_rows.select(
        F.col("id").cast("string").alias("ticket_id"),
        F.format_string("a@%s.example", "key").alias("requester_email"),
    )
    for spec, df in {
        ACCOUNTS: accounts,
        TICKETS: with_missing_columns(tickets, TICKETS),
    }.items():
        df.write.parquet(str(tmp_path / f"{spec.name}.parquet"))
    assert "skew=true" in final_plan(steps.ticket_claims(spark, str(tmp_path)))


def test_shared_domains_handles_skewed_domain(spark, hot_rows):
    raw_df = hot_rows.select(
        F.col("id").cast("string").alias("account_id"),
        F.lit("Oddity Works").alias("company_name"),
        F.format_string("a@%s.example", "key").alias("billing_email"),
    )
    accounts = silver.clean_accounts(with_missing_columns(raw_df, ACCOUNTS))
    usage = make_df(spark, "account_id string", [("1",)])
    assert "skew=true" in final_plan(
        domains.shared_domains(
            accounts, silver.build_domain_lookup(accounts), usage, usage
        )
    )


def test_rescore_event_selection_handles_skewed_org(spark, hot_rows, empty_snapshot):
    accounts = make_df(spark, ACCOUNTS.schema, [account(str(i)) for i in range(1000)])
    events = hot_rows.select(
        F.col("id").cast("string").alias("event_id"),
        F.col("key").cast("string").alias("org_id"),
        F.format_string("a@%s.example", "key").alias("admin_email"),
        F.lit(AS_OF).alias("event_date"),
    )
    bronze = Snapshot(spark, empty_snapshot).bronze._replace(
        accounts=accounts, events=with_missing_columns(events, EVENTS)
    )
    account_changes = accounts.select(
        "account_id", *(F.struct("*").alias(image) for image in ("before", "after"))
    )
    with ScratchSpace(spark) as scratch:
        _, inputs = rescore._get_affected_inputs(
            bronze, {ACCOUNTS: account_changes}, AS_OF, DEFAULT_RULES, scratch
        )
        assert re.search(
            r"SortMergeJoin\(skew=true\) \[coalesce\(org_id", final_plan(inputs.events)
        )


def test_join_on_shared_domain_does_not_duplicate_events(spark):
    accounts = [
        account(f"{i:04d}", billing_email="pay@public.example") for i in range(2000)
    ]
    domain_lookup = silver.build_domain_lookup(
        silver.clean_accounts(make_df(spark, ACCOUNTS.schema, accounts))
    )
    joined_df = silver.join_accounts_by_domain(
        make_df(spark, EVENTS.schema, [make_event("1", "public")]),
        "admin_email",
        domain_lookup,
    )
    assert collect_tuples(joined_df, "account_id") == [("0000",)]


def test_frequent_name_yields_each_pair_once_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "ACCOUNTS_PER_BLOCK", 7)
    names = ["Oddity Works Ltda", "Oddity Works Ltd"]
    rows = [account(f"{i:03d}", company_name=names[i % 2]) for i in range(100)]
    accounts = silver.clean_accounts(make_df(spark, ACCOUNTS.schema, rows))
    pairs = collect_tuples(
        duplicates.find_duplicate_pairs(accounts), "account_a", "account_b"
    )
    assert len(pairs) == len(set(pairs)) == 100 * 99 // 2


@pytest.mark.parametrize(
    "name",
    [
        "contract_coverage",
        "domain_typo_matches",
        "owner_top_accounts",
        "risk_level_transitions",
        "rolling_active_users",
        "shared_domains",
        "ticket_backlog_daily",
        "usage_around_critical_tickets",
        "usage_drop_weeks",
        "usage_outside_contract",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, snapshot, name):
    plan = get_physical_plan(QUERIES[name](spark, snapshot))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
    assert len(re.findall(r"FileScan parquet \[event_id", plan)) <= 1
