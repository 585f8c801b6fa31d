"""Streaming results must not depend on micro-batch size, arrival order or restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdfast.cleaning.silver import clean_events
from holdfast.schemas import EVENTS, TICKETS
from holdfast.snapshot import Snapshot
from holdfast.sources.scratch import checkpointed
from holdfast.streaming.events import DailyUsage, SilverEvents
from holdfast.streaming.job import compute_day_ranges, read_parquet_stream
from holdfast.streaming.loads import ContinuousLoad
from holdfast.streaming.scores import LiveScores
from holdfast.streaming.sessions import UserSessions
from holdfast.streaming.tickets import ErrorsBeforeTickets, TicketEscalations
from tests.odd_rows import write_edge_case_snapshot
from tests.support import (
    AS_OF,
    days_ago,
    assert_same_rows,
    run_reference_sql,
    deliver_export,
    make_event,
    make_df,
    hours_later,
    stopping_at,
    make_ticket,
    collect_tuples,
)

SPECS = {"events": EVENTS, "tickets": TICKETS}

# Maps each reference SQL name to (job factory, input streams, last table the job writes).
JOBS = {
    "stream_silver_events": (
        lambda path, data: SilverEvents(path, data.directory, AS_OF),
        ["events"],
        "copies",
    ),
    "stream_daily_usage": (
        lambda path, data: DailyUsage(path, data.directory, AS_OF),
        ["events"],
        "copies",
    ),
    "stream_user_sessions": (
        lambda path, data: UserSessions(data.spark, path, AS_OF),
        ["events"],
        "seen",
    ),
    "stream_ticket_escalations": (
        lambda path, data: TicketEscalations(path, data.accounts, data.directory),
        ["tickets"],
        "counted_tickets",
    ),
    "stream_errors_before_tickets": (
        lambda path, data: ErrorsBeforeTickets(path, data.directory, AS_OF),
        ["events", "tickets"],
        "copies",
    ),
    "stream_risk_scores": (
        lambda path, data: LiveScores(
            path, data.accounts, data.directory, data.contracts, AS_OF
        ),
        ["events", "tickets"],
        "copies",
    ),
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    snapshot = Snapshot(
        spark, write_edge_case_snapshot(tmp_path_factory.mktemp("streams"), seed=3)
    )
    snapshot.directory = checkpointed(snapshot.directory)
    return snapshot


@pytest.fixture
def directory(spark):
    return make_df(
        spark,
        "email_domain string, account_id string",
        [("a.example", "a"), ("b.example", "b")],
    )


@pytest.mark.parametrize("definition", JOBS)
def test_out_of_order_micro_batches_with_restart_match_batch_result(
    spark, data, definition, tmp_path
):
    make_job, streams, last_table = JOBS[definition]
    rows_by_stream = {
        name: pq.read_table(data.path(SPECS[name].name)).to_pylist() for name in streams
    }
    for stream_rows in rows_by_stream.values():
        random.Random(1).shuffle(stream_rows)
    if definition == "stream_ticket_escalations":
        rows_by_stream["tickets"].sort(
            key=lambda row: (row["ingested_at"], row["ticket_id"])
        )

    def process_batch(batch_id, start, end):
        batch = {
            name: rows[int(start * len(rows)) : int(end * len(rows))]
            for name, rows in rows_by_stream.items()
        }
        job = make_job(str(tmp_path), data)
        job.process(
            batch_id,
            **{
                name: make_df(spark, SPECS[name].schema, rows)
                for name, rows in batch.items()
            },
        )
        return job

    process_batch(0, 0, 0.5)
    with stopping_at(last_table):
        process_batch(1, 0.5, 0.8)
    process_batch(1, 0.5, 0.8)
    process_batch(2, 0.8, 1)
    assert_same_rows(
        process_batch(2, 0.8, 1).read(), run_reference_sql(definition, data.folder)
    )


def test_output_files_match_silver_events_after_each_batch(spark, directory, tmp_path):
    shared_fields = {"org_id": "o", "user_id": "u", "event_date": days_ago(20)}
    batches = [
        [
            make_event("1", "a", **shared_fields),
            make_event("2", "a", event_date=days_ago(20)),
            make_event("3", "a", event_date=days_ago(9)),
        ],
        [
            make_event("4", "b", **shared_fields, ingested_at=hours_later(900)),
            make_event("5", "b", event_date=days_ago(9)),
        ],
        [make_event("0", "a", **shared_fields), make_event("6", "b")],
    ]
    job = SilverEvents(str(tmp_path), directory, AS_OF)
    processed_events = []
    unchanged_files = set()
    for batch_id, events in enumerate(batches):
        job.process(batch_id, events=make_df(spark, EVENTS.schema, events))
        processed_events += events
        expected_df = clean_events(
            make_df(spark, EVENTS.schema, processed_events), directory, AS_OF
        )
        assert_same_rows(spark.read.parquet(*job.silver.head.folders()), expected_df)
        assert unchanged_files <= set(job.read().inputFiles())
        unchanged_files = set(job.silver.read([str(days_ago(9))]).inputFiles())


def test_retry_under_another_account_retracts_original_account_aggregates(
    spark, directory, tmp_path
):
    shared_fields = {"org_id": "o", "user_id": "u", "event_type": "error"}
    batches = [
        [make_event("1", "a", **shared_fields)],
        [],
        [make_event("2", "b", **shared_fields, ingested_at=hours_later(900))],
    ]
    usage_job = DailyUsage(str(tmp_path / "usage"), directory, AS_OF)
    errors_job = ErrorsBeforeTickets(str(tmp_path / "errors"), directory, AS_OF)
    for batch_id, (events, tickets) in enumerate(
        zip(batches, [[make_ticket("ta", "a"), make_ticket("tb", "b")], [], []])
    ):
        usage_job.process(batch_id, events=make_df(spark, EVENTS.schema, events))
        errors_job.process(
            batch_id,
            events=make_df(spark, EVENTS.schema, events),
            tickets=make_df(spark, TICKETS.schema, tickets),
        )
    assert collect_tuples(usage_job.read()) == [("b", AS_OF, 1, 1, 1, 0)]
    assert collect_tuples(errors_job.read(), "ticket_id", "error_events") == [("tb", 1)]


def test_late_event_merges_sessions_across_midnight_and_restart(spark, tmp_path):
    landing_path = str(tmp_path / "landing")

    def ingest_events(*event_times):
        events = [
            make_event(
                f"{day} {time}", "a", user_id="u", event_date=day, event_time=time
            )
            for day, time in event_times
        ]
        make_df(spark, EVENTS.schema, events).coalesce(1).write.parquet(
            landing_path, mode="append"
        )
        job = UserSessions(spark, str(tmp_path / "job"), AS_OF)
        job.start(
            {"events": read_parquet_stream(spark, EVENTS.schema, landing_path)}
        ).awaitTermination()
        return collect_tuples(job.read().orderBy("session_start"), "events")

    assert ingest_events(
        (days_ago(1), "23:40:00"), (AS_OF, "00:40:00"), (AS_OF, "01:10:01")
    ) == [(1,), (1,), (1,)]
    assert ingest_events((AS_OF, "00:10:00"), (AS_OF, "00:40:00")) == [(3,), (1,)]


def test_live_scores_rejects_state_from_different_as_of_date(data, tmp_path):
    LiveScores(str(tmp_path), data.accounts, data.directory, data.contracts, AS_OF)
    with pytest.raises(ValueError, match="2024-03-31"):
        LiveScores(
            str(tmp_path), data.accounts, data.directory, data.contracts, days_ago(-1)
        )


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_files_load_in_delivery_order_regardless_of_discovery_order(
    spark, lake, tmp_path, files_per_batch
):
    inbox = tmp_path / "in box"
    header = "ticket_id,org_id,requester_email"
    deliver_export(
        inbox, 21, "support_tickets.3.csv", f"status,{header}", "Resolved,t,1,x@a"
    )
    deliver_export(
        inbox,
        20,
        "support_tickets.2.csv",
        f"{header},subject",
        "t,1,x@a,wrong",
        "t,1,x@a,twice",
    )
    deliver_export(
        inbox,
        19,
        "support_tickets.1.csv",
        f"{header},subject,status",
        "t,1,x@a,Help,Open",
    )
    job = ContinuousLoad(lake, str(inbox), str(tmp_path / "job"))
    for _ in range(2):
        job.start({"files": job.watch_inbox(files_per_batch)}).awaitTermination()
    assert sorted(collect_tuples(job.read(), "file_id", "status")) == [
        (1, "ok"),
        (2, "erro"),
        (3, "ok"),
    ]
    bronze_rows = collect_tuples(
        lake.bronze(TICKETS).read(), "subject", "status", "ingested_at"
    )
    assert bronze_rows == [("Help", "Resolved", hours_later(1))]


def test_day_ranges_exclude_largest_gaps(spark):
    days = [0, *range(1000, 1040, 2), 5000, None]
    ranges = compute_day_ranges(
        make_df(spark, "day int", [(day,) for day in days]), F.col("day")
    )
    assert (len(ranges), ranges[0], ranges[-1]) == (8, (0, 0), (5000, 5000))
    assert all(any(start <= day <= end for start, end in ranges) for day in days[:-1])
