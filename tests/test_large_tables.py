"""Jobs that affect a few events must not shuffle or sort the whole table. All test data is synthetic."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from holdfast.cleaning import silver
from holdfast.cleaning.steps import distinct_events
from holdfast.ingest.bronze import BronzeTable
from holdfast.ingest.steps import load_audit
from holdfast.operators.joins import lookup
from holdfast.operators.upsert import compute_upsert_changes
from holdfast.plans import rescore
from holdfast.schemas import ACCOUNTS, EVENTS
from holdfast.scoring.rules import DEFAULT_RULES
from holdfast.snapshot import Snapshot
from holdfast.sources.scratch import ScratchSpace, checkpointed
from holdfast.sources.table import VersionedTable
from holdfast.streaming.events import DailyUsage
from tests.catalogue import QUERIES
from tests.support import (
    AS_OF,
    account,
    days_ago,
    assert_same_rows,
    run_reference_sql,
    make_contract,
    make_event,
    final_plan,
    make_df,
    hours_later,
    make_ticket,
    collect_tuples,
    write_snapshot,
)

NUM_ROWS = 1200
SMALL_ROW_COUNT = NUM_ROWS // 6


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write a snapshot with three days of old events, a few recent ones, retries, a churned account and a small export."""
    events = [
        make_event(
            f"e{i}",
            "a",
            event_date=days_ago(90 + i % 3),
            ingested_at=hours_later(-24 * (90 + i % 3)),
        )
        for i in range(NUM_ROWS)
    ]
    events += [
        make_event(f"retry{i}", "a", user_id=f"e{i}", event_date=days_ago(90 + i))
        for i in range(3)
    ]
    events += [
        make_event("recent", "a", user_id=None),
        make_event("recent-too", "a", user_id=None),
        make_event("last", "gone"),
    ]
    header = "event_id,org_id,admin_email,platform"
    return write_snapshot(
        tmp_path_factory.mktemp("history"),
        crm_accounts=[account("a"), account("gone", status="Churned")],
        crm_contracts=[make_contract("k", "a")],
        user_activity_events=events,
        support_tickets=[make_ticket("t", "a")],
        export_files=[
            {
                "file_id": 1,
                "table_name": EVENTS.name,
                "delivered_at": hours_later(1),
                "header_line": header,
            }
        ],
        event_exports=[
            {
                "file_id": 1,
                "event_id": event_id,
                "org_id": "org-a",
                "admin_email": "it@a.example",
                "platform": "web",
            }
            for event_id in ("e7", "new")
        ],
    )


@pytest.fixture(autouse=True)
def only_the_directory_is_broadcast(settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        silver,
        "lookup",
        lambda df, lookup_df, *args: lookup(df, F.broadcast(lookup_df), *args),
    )


def max_shuffle_rows(df):
    """Execute the DataFrame and return the row count of its largest shuffle."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if "Exchange" not in plan.toString():
        return 0
    stages = plan.context().stageCache().valuesIterator()
    row_counts = [0]
    while stages.hasNext():
        if (
            stage := stages.next()
        ).nodeName() == "ShuffleQueryStage" and stage.isMaterialized():
            row_counts.append(int(str(stage.getRuntimeStatistics().rowCount().get())))
    return max(row_counts)


@pytest.fixture
def event_shuffles(monkeypatch):
    """Record the row count of the largest shuffle for each Parquet write of events."""
    shuffle_sizes = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        if "event_id" in writer._df.columns:
            shuffle_sizes.append(max_shuffle_rows(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr("holdfast.sources.table.ROWS_PER_FILE", 50, raising=False)
    return shuffle_sizes


def test_load_shuffles_only_redelivered_stored_events(spark, history, event_shuffles):
    assert collect_tuples(load_audit(spark, history), "rows_loaded", "table_rows") == [
        (2, NUM_ROWS + 7)
    ]
    assert max(event_shuffles) < SMALL_ROW_COUNT


def test_read_after_load_shuffles_only_updated_events(spark, history):
    loaded_df = QUERIES["load_events"](spark, history)
    assert max_shuffle_rows(loaded_df) < SMALL_ROW_COUNT
    assert_same_rows(loaded_df, run_reference_sql("load_events", history))


def test_deduplication_sorts_only_duplicate_events(spark, history):
    distinct_df = distinct_events(spark, history)
    assert max_shuffle_rows(distinct_df) < SMALL_ROW_COUNT
    assert_same_rows(distinct_df, run_reference_sql("distinct_events", history))


def test_silver_events_write_avoids_full_sort(spark, history, event_shuffles):
    assert_same_rows(
        QUERIES["silver_events"](spark, history),
        run_reference_sql("silver_events", history),
    )
    assert max(event_shuffles) < SMALL_ROW_COUNT


def test_refresh_avoids_full_event_sort(spark, history, event_shuffles):
    assert (EVENTS.name, NUM_ROWS + 2) in collect_tuples(
        QUERIES["refresh_layers"](spark, history), "table_name", "row_count"
    )
    assert max(event_shuffles) < SMALL_ROW_COUNT


def test_erasure_does_not_shuffle_retained_events(spark, history, event_shuffles):
    assert ("bronze", EVENTS.name, NUM_ROWS + 6, 1, NUM_ROWS + 5) in collect_tuples(
        QUERIES["erase_former_customers"](spark, history)
    )
    assert max(event_shuffles) < SMALL_ROW_COUNT


def test_silver_stream_shuffles_only_retries_and_late_events(
    spark, history, event_shuffles
):
    assert_same_rows(
        QUERIES["stream_silver_events"](spark, history),
        run_reference_sql("silver_events", history),
    )
    assert max(event_shuffles) < SMALL_ROW_COUNT


def test_profile_scales_shuffle_partitions_and_restores_conf(
    spark, history, monkeypatch
):
    partition_counts = []
    original_conf = spark.conf.getAll

    def spy_checkpointed(df):
        partition_counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return checkpointed(df)

    monkeypatch.setattr("holdfast.session.ROWS_PER_TASK", NUM_ROWS // 20, raising=False)
    monkeypatch.setattr("holdfast.quality.checks.checkpointed", spy_checkpointed)
    assert_same_rows(
        QUERIES["bronze_profile"](spark, history),
        run_reference_sql("bronze_profile", history),
    )
    assert partition_counts == [20] and spark.conf.getAll == original_conf


def test_rescore_does_not_shuffle_old_events_of_active_customers(spark, history):
    bronze = Snapshot(spark, history).bronze
    changes_df = bronze.accounts.select(
        "account_id", *(F.struct("*").alias(image) for image in ("before", "after"))
    )
    with ScratchSpace(spark) as scratch:
        _, inputs = rescore._get_affected_inputs(
            bronze, {ACCOUNTS: changes_df}, AS_OF, DEFAULT_RULES, scratch
        )
        assert max_shuffle_rows(inputs.events) < SMALL_ROW_COUNT
        assert sorted(collect_tuples(inputs.events, "event_id")) == [
            ("last",),
            ("recent",),
        ]


def test_usage_stream_does_not_shuffle_deduplication_log(
    spark, history, event_shuffles
):
    assert_same_rows(
        QUERIES["stream_daily_usage"](spark, history),
        run_reference_sql("stream_daily_usage", history),
    )
    assert max(event_shuffles) < SMALL_ROW_COUNT


def test_upsert_change_counts_do_not_shuffle_stored_events(
    spark, history, event_shuffles
):
    assert collect_tuples(QUERIES["upsert_change_counts"](spark, history)) == [
        (1, EVENTS.name, 1, 1, 0, 0)
    ]
    assert max(event_shuffles) < SMALL_ROW_COUNT


def test_daily_pipeline_avoids_full_event_shuffle(spark, history, event_shuffles):
    assert collect_tuples(QUERIES["exports_to_alerts"](spark, history), "scope") == [
        ("overall",)
    ]
    assert max(event_shuffles) < SMALL_ROW_COUNT


def test_scoring_exports_avoids_full_event_shuffle(spark, history, event_shuffles):
    assert collect_tuples(
        QUERIES["exports_to_scores"](spark, history), "account_id", "events_last_30d"
    ) == [("a", 1)]
    assert max(event_shuffles) < SMALL_ROW_COUNT


def test_load_with_refresh_avoids_full_event_shuffle(spark, history, event_shuffles):
    assert collect_tuples(
        QUERIES["ingest_exports"](spark, history), "status", "table_rows"
    ) == [("ok", NUM_ROWS + 7)]
    assert max(event_shuffles) < SMALL_ROW_COUNT


def test_scoring_exports_avoids_full_event_shuffle_without_auto_broadcast(
    spark, history, event_shuffles, monkeypatch
):
    monkeypatch.setattr(silver, "lookup", lookup)
    assert collect_tuples(
        QUERIES["exports_to_scores"](spark, history), "account_id", "events_last_30d"
    ) == [("a", 1)]
    assert max(event_shuffles) < SMALL_ROW_COUNT


def test_shuffles_only_low_volume_domains_when_lookup_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(silver, "lookup", lookup)
    monkeypatch.setattr("holdfast.operators.demand.BROADCAST_ROWS", 2)
    domain_lookup_df = make_df(
        spark,
        "email_domain string, account_id string",
        [(f"{key}.example", key) for key in "abcd"],
    )
    rows = [make_event(f"e{i}", "a") for i in range(NUM_ROWS)]
    rows += [
        make_event(
            "retry", "b", org_id="org-a", user_id="e0", ingested_at=hours_later(1)
        ),
        make_event("rare", "c"),
    ]
    events_df = make_df(
        spark,
        EVENTS.schema,
        [
            *rows,
            make_event("stray", "unknown"),
            make_event("blank", "a", admin_email=None),
        ],
    )
    cleaned_df = silver.clean_events(
        events_df, domain_lookup_df, AS_OF, silver.build_duplicate_filter(events_df)
    )
    assert max_shuffle_rows(cleaned_df) < SMALL_ROW_COUNT
    expected = [
        *((f"e{i}", "a") for i in range(1, NUM_ROWS)),
        ("retry", "b"),
        ("rare", "c"),
    ]
    assert sorted(collect_tuples(cleaned_df, "event_id", "account_id")) == sorted(
        expected
    )


def test_load_scales_shuffle_partitions_and_stages_with_zstd(
    spark, history, monkeypatch
):
    calls = []
    original_upsert = BronzeTable.upsert
    original_conf = spark.conf.getAll

    def spy_upsert(table, validation_results, records_df):
        if validation_results:
            codecs = {path.split(".")[-2] for path in records_df.inputFiles()}
            calls.append((int(spark.conf.get("spark.sql.shuffle.partitions")), codecs))
        original_upsert(table, validation_results, records_df)

    monkeypatch.setattr(
        "holdfast.session.tasks_for", lambda spark, row_count: min(5 * row_count, 12)
    )
    monkeypatch.setattr(BronzeTable, "upsert", spy_upsert)
    assert collect_tuples(load_audit(spark, history), "rows_loaded") == [(2,)]
    assert calls == [(10, {"zstd"})] and spark.conf.getAll == original_conf


def test_refresh_scales_shuffle_partitions_and_restores_conf(
    spark, history, monkeypatch
):
    partition_counts = []
    original_replace = VersionedTable.replace
    original_conf = spark.conf.getAll

    def spy_replace(table, df, **kwargs):
        partition_counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return original_replace(table, df, **kwargs)

    monkeypatch.setattr("holdfast.session.ROWS_PER_TASK", NUM_ROWS // 20)
    monkeypatch.setattr(VersionedTable, "replace", spy_replace)
    assert (EVENTS.name, NUM_ROWS + 2) in collect_tuples(
        QUERIES["refresh_layers"](spark, history), "table_name", "row_count"
    )
    assert partition_counts == [20] * 5 and spark.conf.getAll == original_conf


def test_late_event_does_not_reaggregate_other_users_on_same_day(
    spark, tmp_path, monkeypatch
):
    job = DailyUsage(
        str(tmp_path),
        make_df(spark, "email_domain string, account_id string", [("a.example", "a")]),
        AS_OF,
    )
    job.process(
        0,
        events=make_df(
            spark, EVENTS.schema, [make_event(f"e{i}", "a") for i in range(NUM_ROWS)]
        ),
    )
    shuffle_sizes = []
    original_append = job.totals.append

    def spy_append(df, *args, **kwargs):
        shuffle_sizes.append(max_shuffle_rows(df))
        original_append(df, *args, **kwargs)

    monkeypatch.setattr(job.totals, "append", spy_append)
    job.process(
        1,
        events=make_df(
            spark,
            EVENTS.schema,
            [make_event("late", "a", user_id="e7", event_type="error")],
        ),
    )
    assert collect_tuples(job.read(), "events", "users", "error_events") == [
        (NUM_ROWS + 1, NUM_ROWS, 1)
    ]
    assert max(shuffle_sizes) < SMALL_ROW_COUNT


def test_upsert_shuffles_redelivered_rows_only_for_change_detection(spark):
    stored_df = make_df(
        spark,
        "id int, value string",
        [(key, "old") for key in [None, *range(NUM_ROWS)]],
    )
    incoming_df = make_df(
        spark,
        "id int, value string, step int",
        [(1, "old", 1), (2, "new", 1), (NUM_ROWS, "new", 1)],
    )
    changes_df = compute_upsert_changes(
        stored_df, incoming_df, "id", [stored_df.columns]
    )
    assert final_plan(changes_df).count("Exchange hashpartitioning(id") == 1
    assert max_shuffle_rows(changes_df) < SMALL_ROW_COUNT
    assert sorted(collect_tuples(changes_df.select("id", "before.value"))) == [
        (2, "old"),
        (NUM_ROWS, None),
    ]
