"""Ingestion tests using small CSV deliveries with synthetic records and errors."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from holdfast.cleaning.silver import build_silver_layer
from holdfast.ingest.bronze import BronzeTable
from holdfast.ingest.history import update_account_history
from holdfast.ingest.loading import (
    create_layers,
    load_exports,
    quarantine_exports,
    read_audit,
)
from holdfast.plans.described import ingest_from_specs
from holdfast.schemas import (
    ACCOUNTS,
    CONTRACTS,
    DATE,
    EVENTS,
    INT,
    SOURCE_TABLES,
    TEXT,
    TableSpec,
)
from holdfast.sources.deliveries import find_exports
from tests.catalogue import ALL_DEFINITIONS
from tests.support import (
    LOADED_AT,
    account,
    make_contract,
    deliver_export,
    make_event,
    hours_later,
    layer,
    stopping_at,
    make_ticket,
    collect_tuples,
)

ACCOUNT_HEADER = "account_id,company_name,billing_email"

EXPECTED_AUDIT = [
    (1, "ok", 2, 2),
    (2, "erro", 0, 0),
    (3, "erro", 0, 2),
    (4, "ok", 2, 3),
    (5, "ok", 1, 1),
    (6, "erro", 0, 1),
]


@pytest.fixture
def exports(spark, lake, tmp_path):
    create_layers(
        lake,
        layer(
            spark, [account("a", plan="Team", health_score=50, ingested_at=LOADED_AT)]
        ),
    )
    inbox = tmp_path / "inbox"
    deliver_export(
        inbox,
        19,
        "crm_accounts.1.csv",
        f"health_score,{ACCOUNT_HEADER}",
        ",a,A,x@a",
        "7.0,b,none,x@b",
    )
    # Contract k2 references account c, which does not arrive until an hour later.
    deliver_export(
        inbox, 19, "crm_contracts.2.csv", "contract_id,account_id", "k1,b", "k2,c"
    )
    deliver_export(
        inbox, 20, "crm_accounts.3.csv", ACCOUNT_HEADER, "d,D,x@d", "e,N/A,x@e"
    )
    deliver_export(
        inbox,
        20,
        "crm_accounts.4.csv",
        f"{ACCOUNT_HEADER},plan",
        "b,B,x@b,Pro",
        "c,C,x@c,",
    )
    deliver_export(inbox, 20, "crm_contracts.5.csv", "contract_id,account_id", "k2,c")
    deliver_export(inbox, 21, "crm_contracts.6.csv", "contract_id,account_id", "k3,d")
    return find_exports(spark, str(inbox))


def assert_loaded(lake):
    assert (
        sorted(
            collect_tuples(
                read_audit(lake), "file_id", "status", "rows_loaded", "table_rows"
            )
        )
        == EXPECTED_AUDIT
    )
    assert sorted(
        collect_tuples(
            lake.bronze(ACCOUNTS).read(),
            "account_id",
            "plan",
            "health_score",
            "ingested_at",
        )
    ) == [
        ("a", "Team", None, LOADED_AT),
        ("b", "Pro", 7, hours_later(1)),
        ("c", None, None, hours_later(2)),
    ]
    assert collect_tuples(
        lake.bronze(CONTRACTS).read(), "contract_id", "ingested_at"
    ) == [("k2", hours_later(2))]


@pytest.mark.parametrize("files_per_pass", [100, 4])
def test_file_loads_are_atomic_and_idempotent(
    lake, exports, monkeypatch, files_per_pass
):
    monkeypatch.setattr("holdfast.ingest.loading.FILES_PER_PASS", files_per_pass)
    load_exports(lake, exports)
    versions = [lake.bronze(spec).head.version for spec in SOURCE_TABLES]
    load_exports(lake, exports)
    assert [lake.bronze(spec).head.version for spec in SOURCE_TABLES] == versions
    assert_loaded(lake)


@pytest.mark.parametrize(
    "table, commits", [("crm_accounts", 1), ("crm_contracts", 0), ("crm_contracts", 1)]
)
def test_retry_after_crash_matches_uninterrupted_load(lake, exports, table, commits):
    with stopping_at(table, skip=commits):
        load_exports(lake, exports)
    load_exports(lake, exports)
    assert_loaded(lake)


def test_history_records_each_version_once_regardless_of_batching(lake, exports):
    update_account_history(lake)
    load_exports(lake, exports[:2])
    load_exports(lake, exports)
    update_account_history(lake)
    history_df = update_account_history(lake)
    assert sorted(
        collect_tuples(
            history_df,
            "account_id",
            "version_no",
            "plan",
            "health_score",
            "valid_from",
            "valid_to",
        )
    ) == [
        ("a", 1, "Team", 50, LOADED_AT, hours_later(1)),
        ("a", 2, "Team", None, hours_later(1), None),
        ("b", 1, None, 7, hours_later(1), hours_later(2)),
        ("b", 2, "Pro", 7, hours_later(2), None),
        ("c", 1, None, None, hours_later(2), None),
    ]
    assert_loaded(lake)


def test_history_captures_changes_after_bronze_is_replaced(spark, lake, exports):
    update_account_history(lake)
    lake.bronze(ACCOUNTS).replace(
        layer(spark, [account("a", plan="Pro"), account("z")]).accounts
    )
    versions = collect_tuples(
        update_account_history(lake), "account_id", "version_no", "plan"
    )
    assert sorted(versions) == [("a", 1, "Team"), ("a", 2, "Pro"), ("z", 1, None)]


def test_quarantine_stores_raw_cells_without_modifying_bronze(lake, exports):
    quarantine_exports(lake, exports)
    quarantine_df = quarantine_exports(lake, exports)
    assert sorted(
        collect_tuples(quarantine_df, "file_id", "reason", "column_name", "cells")
    ) == [
        (
            2,
            "unknown_account",
            "account_id",
            [("contract_id", "k2"), ("account_id", "c")],
        ),
        (
            3,
            "required_null",
            "company_name",
            [("account_id", "e"), ("company_name", "N/A"), ("billing_email", "x@e")],
        ),
        (
            6,
            "unknown_account",
            "account_id",
            [("contract_id", "k3"), ("account_id", "d")],
        ),
    ]
    assert lake.bronze(ACCOUNTS).head.version == 1


def test_malformed_files_are_rejected_and_part_files_use_their_own_headers(
    spark, lake, tmp_path
):
    # The malformed files are synthetic.
    inbox = tmp_path / "inbox"
    deliver_export(inbox, 19, "crm_accounts.1.csv")
    deliver_export(
        inbox,
        19,
        "crm_accounts.2.csv",
        f"{ACCOUNT_HEADER},plan",
        "a,A,x@a,Team",
        "b,B,x@b,Team,",
    )
    deliver_export(
        inbox,
        19,
        "crm_accounts.3.csv",
        f"{ACCOUNT_HEADER},plan,plan",
        "a,A,x@a,Team,Pro",
    )
    deliver_export(inbox, 19, "crm_accounts.4.csv").write_bytes(bytes(range(256)) * 40)
    deliver_export(inbox, 19, "crm_accounts.5.csv/part-1", ACCOUNT_HEADER, "a,A,x@a")
    deliver_export(
        inbox,
        19,
        "crm_accounts.5.csv/part-2",
        "billing_email,company_name,account_id",
        "x@b,B,b",
    )
    load_exports(lake, find_exports(spark, str(inbox)))
    assert dict(collect_tuples(read_audit(lake), "file_id", "status")) == {
        1: "erro",
        2: "erro",
        3: "erro",
        4: "erro",
        5: "ok",
    }
    assert sorted(
        collect_tuples(lake.bronze(ACCOUNTS).read(), "account_id", "billing_email")
    ) == [("a", "x@a"), ("b", "x@b")]


def test_overwritten_file_is_reloaded_even_if_older_than_other_files(
    spark, lake, tmp_path
):
    def write_csv(name, mtime, *lines):
        (tmp_path / name).write_text("\n".join(lines))
        os.utime(tmp_path / name, (mtime, mtime))

    write_csv(
        "support_tickets.csv", 9000, "ticket_id,org_id,requester_email", "t,1,x@a"
    )
    for mtime, company_name in [(1000, "Old"), (2000, "New")]:
        write_csv("crm_accounts.csv", mtime, ACCOUNT_HEADER, f"a,{company_name},x@a")
        load_exports(lake, find_exports(spark, str(tmp_path)))
    assert collect_tuples(lake.bronze(ACCOUNTS).read(), "company_name") == [("New",)]
    assert sorted(collect_tuples(read_audit(lake), "table_name")) == [
        ("crm_accounts",)
    ] * 2 + [("support_tickets",)]


def test_sparse_upserts_write_only_changed_rows_until_compaction(spark, lake, tmp_path):
    create_layers(
        lake,
        layer(
            spark,
            events=[
                make_event(str(index), "a", duration_sec=0) for index in range(5000)
            ],
        ),
    )
    for hour, step in [(19, 100), (20, 1000)]:
        updates = (
            f"{index},org-a,it@a.example,{hour}" for index in range(0, 5001, step)
        )
        deliver_export(
            tmp_path / "inbox",
            hour,
            EVENTS.file,
            "event_id,org_id,admin_email,duration_sec",
            *updates,
        )
        load_exports(lake, find_exports(spark, str(tmp_path / "inbox")))
    files = tmp_path.glob("lake/bronze/user_activity_events/data/*/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) == 5000 + 51 + 6

    bronze_events = BronzeTable(lake, EVENTS)
    expected = [(0, 4950), (19, 45), (20, 6)]
    position = bronze_events.position
    for loads_to_compact in (2, 0):
        lake.publish()
        for df in (bronze_events.table.read(), lake.published("bronze", EVENTS.name)):
            assert (
                df.schema == EVENTS.schema
                and sorted(collect_tuples(df.groupBy("duration_sec").count()))
                == expected
            )
        assert (bronze_events.fold(), bronze_events.position) == (
            loads_to_compact,
            position,
        )


def test_custom_table_is_ingested_from_its_spec(spark, lake, tmp_path):
    columns = {"held_on": DATE, "call_id": TEXT, "minutes": INT}
    calls_spec = TableSpec(
        "calls",
        columns,
        needed=("minutes",),
        date_format="dd/MM/yyyy",
        key="call_id",
        file="phone.csv",
    )
    header = "call_id,held_on,minutes"
    records = ["a,01/02/2024,5", "b,29/02/2024", "c", "d,2024-02-01,7", "e,30/02/2024"]
    deliver_export(tmp_path, 19, "phone.1.csv", header, *records)
    deliver_export(tmp_path, 20, "phone.2.csv", header, "a,01/01/2000,9,")
    deliver_export(tmp_path, 20, "crm_accounts.3.csv", ACCOUNT_HEADER, "a,A,x@a")
    audit_df = ingest_from_specs(lake, str(tmp_path), [calls_spec])
    assert sorted(collect_tuples(audit_df, "file_id", "status", "table_rows")) == [
        (1, "ok", 5),
        (2, "erro", 5),
    ]
    call_dates = dict(
        collect_tuples(lake.bronze(calls_spec).read(), "call_id", "held_on")
    )
    assert call_dates == {
        "a": date(2024, 2, 1),
        "b": date(2024, 2, 29),
        "c": None,
        "d": None,
        "e": None,
    }
    assert sorted(
        collect_tuples(lake.silver(calls_spec).read(), "call_id", "minutes")
    ) == [("a", 5), ("d", 7)]


def test_silver_drops_unvalidated_rows_missing_required_values(spark):
    bronze = layer(
        spark,
        [account("a"), account(None, billing_email="pay@b.example")],
        [
            make_contract("k", "a"),
            make_contract(None, "a"),
            make_contract("open", "a", end_date=None),
        ],
        [
            make_event("e", "a"),
            make_event(None, "a"),
            make_event("f", "a", org_id=None),
            make_event("g", "a", event_date=None),
        ],
        [make_ticket("t", "a"), make_ticket(None, "a")],
    )
    silver_keys = [
        collect_tuples(df, spec.key)
        for spec, df in zip(SOURCE_TABLES, build_silver_layer(bronze, LOADED_AT.date()))
    ]
    assert silver_keys == [[("a",)], [("k",)], [("e",)], [("t",)]]


def test_bronze_layer_preserves_raw_tables(spark, snapshot):
    raw_dfs = {
        spec.name: spark.read.parquet(f"{snapshot}/{spec.name}.parquet")
        for spec in SOURCE_TABLES
    }
    expected = [
        (
            "bronze",
            name,
            column,
            ordinal,
            data_type,
            len(values),
            len(values) - values.null_count,
        )
        for name, df in raw_dfs.items()
        for ordinal, ((column, data_type), values) in enumerate(
            zip(df.dtypes, df.toArrow().columns), 1
        )
    ]
    assert sorted(
        collect_tuples(ALL_DEFINITIONS["create_layers"](spark, snapshot))
    ) == sorted(expected)
    row_counts = {f"bronze.{name}": df.count() for name, df in raw_dfs.items()}
    assert (
        dict(collect_tuples(ALL_DEFINITIONS["registered_raw_tables"](spark, snapshot)))
        == row_counts
    )
