"""End-to-end tests for job ordering, failure recovery and the CLI. All addresses are synthetic."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

from holdfast.cleaning.silver import build_silver_layer
from holdfast.cli import main
from holdfast.ingest.loading import create_layers, load_exports
from holdfast.plans.daily import run_daily_pipeline
from holdfast.plans.erasure import erase_former_customers
from holdfast.plans.refresh import refresh_layers
from holdfast.plans.rescore import rescore, score_bronze
from holdfast.reports.outbox import MailingConfig
from holdfast.schemas import ACCOUNTS, RECIPIENT_LINES_SCHEMA
from holdfast.scoring.gold import build_gold_table, score_accounts, score_changes
from holdfast.snapshot import Snapshot
from holdfast.sources.archive import load_archived_exports
from holdfast.sources.database import Database
from holdfast.sources.deliveries import find_exports
from holdfast.sources.table import VersionedTable
from tests.odd_rows import write_edge_case_snapshot
from tests.support import (
    AS_OF,
    account,
    days_ago,
    assert_same_rows,
    make_contract,
    deliver_export,
    make_event,
    make_df,
    hours_later,
    layer,
    stopping_at,
    make_ticket,
    collect_tuples,
    write_snapshot,
)

ACCOUNT_HEADER = "account_id,company_name,billing_email,status"


def assert_gold_is_current(lake, as_of=AS_OF):
    expected_df = build_gold_table(
        score_accounts(build_silver_layer(lake.read_layer("bronze"), as_of), as_of)
    )
    assert_same_rows(lake.gold.read().drop("scored_at"), expected_df.drop("scored_at"))


def test_gold_is_not_built_when_a_silver_step_fails(spark, lake):
    create_layers(lake, layer(spark, [account("a")], events=[make_event("1", "a")]))
    with stopping_at("silver/user_activity_events"):
        refresh_layers(lake, AS_OF)
    assert not lake.gold.exists
    refresh_layers(lake, AS_OF)
    assert_gold_is_current(lake)


def test_rescore_updates_indirectly_affected_accounts(spark, lake, tmp_path):
    shared_keys = {"org_id": "shared", "user_id": "u"}
    bronze = layer(
        spark,
        accounts=[
            *map(
                account,
                [
                    "robbed",
                    "outbid",
                    "beaten",
                    "debtor",
                    "complainer",
                    "leaver",
                    "bystander",
                    "a-mover",
                ],
            ),
            account("heir", billing_email="pay@a-mover.example"),
        ],
        contracts=[make_contract("k", "debtor", payment_status="Overdue")],
        events=[
            *(
                make_event(account_id, account_id)
                for account_id in ["robbed", "outbid", "a-mover", "bystander"]
            ),
            make_event("first", "beaten", **shared_keys),
            make_event(
                "unmatched-retry",
                "newcomer",
                **shared_keys,
                ingested_at=hours_later(0.5),
            ),
        ],
        tickets=[make_ticket("t", "complainer")],
    )
    create_layers(lake, bronze)
    score_bronze(lake, AS_OF)
    inbox = tmp_path / "inbox"
    account_lines = [
        "a-thief,T,x@robbed.example,Churned",
        "newcomer,N,x@newcomer.example,Active",
    ]
    account_lines += [
        "a-mover,M,x@elsewhere.example,Active",
        "leaver,L,pay@leaver.example,Churned",
    ]
    deliver_export(inbox, 19, "crm_accounts.csv", ACCOUNT_HEADER, *account_lines)
    deliver_export(inbox, 19, "crm_contracts.csv", "contract_id,account_id", "k,leaver")
    deliver_export(
        inbox,
        19,
        "support_tickets.csv",
        "ticket_id,org_id,requester_email",
        "t,1,x@unknown.example",
    )
    event_header = (
        "event_id,org_id,admin_email,user_id,event_type,event_date,event_time"
    )
    deliver_export(
        inbox,
        19,
        "user_activity_events.csv",
        event_header,
        "r,org-outbid,x@leaver.example,outbid,login,2024-03-31,12:00:00",
    )
    load_exports(lake, find_exports(spark, str(inbox)))

    with stopping_at("gold/churn_score"):
        rescore(lake, AS_OF)
    changed = dict.fromkeys(
        ["robbed", "outbid", "beaten", "debtor", "complainer", "a-mover", "heir"],
        "changed",
    )
    expected = {**changed, "newcomer": "added", "leaver": "removed"}
    assert sorted(
        collect_tuples(rescore(lake, AS_OF), "account_id", "change_type")
    ) == sorted(expected.items())
    assert_gold_is_current(lake)

    version = lake.gold.head.version
    load_exports(lake, find_exports(spark, str(inbox)))
    assert rescore(lake, AS_OF).isEmpty() and lake.gold.head.version == version


def test_rescore_reads_old_events_for_possibly_inactive_accounts(spark, lake, tmp_path):
    shared_keys = {"org_id": "shared", "user_id": "u"}
    events = [
        *(
            make_event(f"old-{account_id}", account_id, event_date=days_ago(100))
            for account_id in ["silent", "outbid"]
        ),
        make_event("lost", "outbid", **shared_keys),
        make_event("won", "winner", **shared_keys, ingested_at=hours_later(0.5)),
    ]
    create_layers(
        lake,
        layer(
            spark, map(account, ["silent", "outbid", "winner", "never"]), events=events
        ),
    )
    score_bronze(lake, AS_OF)
    renamed_accounts = [
        f"{account_id},New name,pay@{account_id}.example,Active"
        for account_id in ["silent", "outbid", "never"]
    ]
    deliver_export(
        tmp_path / "inbox", 19, "crm_accounts.csv", ACCOUNT_HEADER, *renamed_accounts
    )
    load_exports(lake, find_exports(spark, str(tmp_path / "inbox")))
    assert rescore(lake, AS_OF).isEmpty()
    assert sorted(
        collect_tuples(
            lake.gold.read(), "account_id", "company_name", "engagement_change_pct"
        )
    ) == [
        ("never", "New name", None),
        ("outbid", "New name", -100),
        ("silent", "New name", -100),
        ("winner", "Firm winner", 0),
    ]


def test_rescore_matches_full_refresh_on_edge_case_exports(spark, tmp_path):
    snapshot_dir = write_edge_case_snapshot(tmp_path, seed=7)
    lake = Snapshot(spark, snapshot_dir).lakehouse()
    old_scores_df = score_bronze(lake, AS_OF)
    load_exports(lake, load_archived_exports(spark, snapshot_dir))
    changes_df = rescore(lake, AS_OF)
    assert_gold_is_current(lake)
    assert_same_rows(changes_df, score_changes(old_scores_df, lake.gold.read()))


def test_rescore_fully_recomputes_after_date_change_or_manual_write(
    spark, lake, tmp_path
):
    create_layers(lake, layer(spark, [account("a")], events=[make_event("1", "a")]))
    score_bronze(lake, AS_OF)
    assert collect_tuples(
        rescore(lake, days_ago(-40)), "account_id", "old_score", "new_score"
    ) == [("a", 5, 35)]
    lake.bronze(ACCOUNTS).replace(make_df(spark, ACCOUNTS.schema, [account("b")]))
    assert dict(
        collect_tuples(rescore(lake, days_ago(-40)), "account_id", "change_type")
    ) == {"a": "removed", "b": "added"}
    deliver_export(
        tmp_path / "inbox", 19, "crm_accounts.csv", ACCOUNT_HEADER, "c,C,x@c,Active"
    )
    load_exports(lake, find_exports(spark, str(tmp_path / "inbox")))
    lake.bronze(ACCOUNTS).append(make_df(spark, ACCOUNTS.schema, [account("by-hand")]))
    assert dict(
        collect_tuples(rescore(lake, days_ago(-40)), "account_id", "change_type")
    ) == {"c": "added", "by-hand": "added"}
    assert_gold_is_current(lake, days_ago(-40))


def test_erasure_retry_removes_all_former_customer_data(spark, lake, tmp_path):
    shared_keys = {"org_id": "shared", "user_id": "u"}
    accounts = [
        account("gone", status=" churned "),
        account("gone-too", status="Churned", billing_email="gone@stays.example"),
        account("gone-unknown", status="CHURNED", billing_email="none"),
        account("stays"),
        account("unsure", status=None),
    ]
    events = [
        make_event("beaten", "stays", **shared_keys),
        make_event("retry", "gone", **shared_keys, ingested_at=hours_later(1)),
        make_event("undated", "gone", event_date=None),
    ]
    tickets = [make_ticket("t", "gone"), make_ticket("u", "stays")]
    contracts = [make_contract("k", "gone-unknown"), make_contract("l", "stays")]
    create_layers(lake, layer(spark, accounts, contracts, events, tickets))
    deliver_export(
        tmp_path / "inbox",
        19,
        "support_tickets.csv",
        "ticket_id,org_id,requester_email",
        "v,1,X@Gone.example ",
    )
    load_exports(lake, find_exports(spark, str(tmp_path / "inbox")))
    with stopping_at("bronze/crm_accounts"):
        erase_former_customers(lake, AS_OF)
    assert sorted(collect_tuples(erase_former_customers(lake, AS_OF))) == [
        ("bronze", "crm_accounts", 5, 3, 2),
        ("bronze", "crm_contracts", 2, 1, 1),
        ("bronze", "support_tickets", 3, 2, 1),
        ("bronze", "user_activity_events", 3, 2, 1),
        ("gold", "churn_score", 1, 0, 1),
        ("silver", "crm_accounts", 4, 2, 2),
        ("silver", "crm_contracts", 2, 1, 1),
        ("silver", "support_tickets", 3, 2, 1),
        ("silver", "user_activity_events", 1, 1, 1),
    ]
    load_exports(lake, find_exports(spark, str(tmp_path / "inbox")))
    assert not any(
        "gone" in str(pq.read_table(file).to_pylist()).lower()
        for file in tmp_path.rglob("*.parquet")
    )
    assert_gold_is_current(lake)


def test_daily_pipeline_queues_each_message_once_across_retries(spark, lake, tmp_path):
    inbox = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "reports")
    deliver_export(
        inbox,
        19,
        "crm_accounts.csv",
        f"{ACCOUNT_HEADER},cs_owner",
        "a,A,x@a,Active,Kim",
        "b,B,x@b,Active,Lee",
    )
    deliver_export(inbox, 19, "crm_contracts.csv", "contract_id,account_id", "k,nobody")
    addresses_df = make_df(spark, RECIPIENT_LINES_SCHEMA, [(1, "Kim=kim@cs.example")])

    def run_pipeline():
        return run_daily_pipeline(
            lake,
            inbox,
            output_dir,
            AS_OF,
            addresses_df,
            MailingConfig(manager_address="boss@cs.example"),
            pdf=False,
        )

    with stopping_at("reports/index"):
        run_pipeline()
    assert not lake.table("ops", "outbox").exists
    with stopping_at("ops/unrouted"):
        run_pipeline()
    run_pipeline()
    recipients = sorted(collect_tuples(lake.table("ops", "outbox").read(), "recipient"))
    assert recipients == [("boss@cs.example",), ("kim@cs.example",)]
    assert collect_tuples(lake.table("ops", "unrouted").read(), "cs_owner") == [
        ("Lee",)
    ]
    assert VersionedTable(spark, f"{output_dir}/index").read().count() == 3


def test_cli_builds_reports_from_flat_export_directory(spark, lake, tmp_path, capsys):
    inbox = tmp_path / "data"
    addresses_path = tmp_path / "owners.txt"
    inbox.mkdir()
    (inbox / "crm_accounts.csv").write_bytes(
        f"{ACCOUNT_HEADER},cs_owner,mrr\r\na,A,x@a,Active,Kim,1200\r\n".encode()
    )
    addresses_path.write_text("# owners\nKim=old@cs.example\n  Kim = kim@cs.example\n")

    def run_cli(*args):
        main([*map(str, args), "--lake", lake.root, "--as-of", "2024-03-31"])
        return capsys.readouterr().out

    assert "kim@cs.example" in run_cli(
        "daily",
        "--inbox",
        inbox,
        "--output",
        tmp_path / "out",
        "--addresses",
        addresses_path,
    )
    assert len(list(Path(tmp_path / "out").rglob("*.pdf"))) == 2
    assert "1200.00" in run_cli("analyze", "revenue-at-risk")
    assert collect_tuples(
        spark.sql("SELECT account_id, risk_level FROM gold.churn_score")
    ) == [("a", "Medio")]


def test_cli_runs_maintenance_jobs(spark, lake, tmp_path):
    inbox, run_ids = tmp_path / "inbox", count()

    def run_cli(*args):
        result_path = str(tmp_path / f"result-{next(run_ids)}")
        main(
            [
                *map(str, args),
                "--lake",
                lake.root,
                "--as-of",
                "2024-03-31",
                "--save",
                result_path,
            ]
        )
        return sorted(collect_tuples(spark.read.parquet(result_path)))

    snapshot_dir = write_snapshot(tmp_path / "snapshot", crm_accounts=[account("a")])
    assert run_cli("init", "--snapshot", snapshot_dir)[0] == ("crm_accounts", 1)
    assert run_cli("refresh")[-1] == (5, "gold", "churn_score", 1, 1)
    assert run_cli("history") == [(1, 1)]
    deliver_export(inbox, 19, "crm_accounts.1.csv", ACCOUNT_HEADER, "b,B,x@b,Active")
    deliver_export(
        inbox, 19, "crm_contracts.2.csv", "contract_id,account_id", "k,nobody"
    )
    assert run_cli("check", "--inbox", inbox) == [
        ("crm_contracts", 2, "unknown_account", "account_id", 1)
    ]
    assert [
        row[3]
        for row in run_cli("watch", "--inbox", inbox, "--single-line", "crm_accounts")
    ] == ["ok", "erro"]
    assert spark.table("bronze.crm_accounts").count() == 2
    assert run_cli("fold")[0] == ("crm_accounts", 1)
    assert run_cli("rescore") == [("b", "added", None, 35, None, "Medio")]
    assert run_cli("backfill", "--weeks", 2) == [
        (days_ago(7), 0, 2, 0),
        (AS_OF, 0, 2, 0),
    ]
    assert run_cli("publish", "--url", Database.in_process(spark, "published").url) == [
        ("Medio", 2)
    ]
    assert any(
        "/gold/churn_score/data/" in path for (path,) in run_cli("unused", "--keep", 1)
    )
