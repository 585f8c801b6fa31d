import csv
from datetime import datetime, timezone
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdfast.ingest.loading import create_layers
from holdfast.schemas import ACCOUNTS, CONTRACTS, TICKETS
from holdfast.sources.database import Database
from holdfast.sources.deliveries import find_exports, read_csv, read_records, write_csv
from holdfast.sources.files import Files
from holdfast.sources.scratch import ScratchSpace, get_shared_folder
from holdfast.sources.table import VersionedTable
from tests.support import (
    account,
    assert_same_rows,
    deliver_export,
    make_df,
    layer,
    collect_tuples,
)


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value int", rows).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table"))


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_key_value_df(spark, ("a", 1)), note="first")
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(8).select(
                F.assert_true(F.col("id") < 7, "disk full").cast("int").alias("value")
            )
        )
    reopened = VersionedTable(spark, table.path)
    assert (collect_tuples(reopened.read()), reopened.notes) == (
        [("a", 1)],
        {"note": "first"},
    )


def test_reader_keeps_its_snapshot_when_table_is_overwritten_from_it(spark, table):
    old_df = table.replace(make_key_value_df(spark, ("a", 1)))
    table.replace(old_df.withColumn("value", F.col("value") + 1))
    assert (collect_tuples(old_df), collect_tuples(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_merge_rewrites_only_partitions_with_deleted_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), by="value")
    table.replace(make_key_value_df(spark, ("a", 1), ("b", 2), (None, 2), ("d", 3)))
    previous_version = table.head
    table.merge(
        make_key_value_df(spark, ("e", 1), ("f", 4)),
        stale=make_key_value_df(spark, (None, 2), ("d", 3)),
    )
    assert set(previous_version.folders()) & set(table.head.folders()) == set(
        previous_version.folders(["1"])
    )
    assert sorted(collect_tuples(table.read())) == [
        ("a", 1),
        ("b", 2),
        ("e", 1),
        ("f", 4),
    ]
    table.replace_partition("1", make_key_value_df(spark, ("g", 1)))
    assert sorted(collect_tuples(table.read(["1", "2", "3"]))) == [("b", 2), ("g", 1)]


def test_cleanup_deletes_only_folders_created_by_current_run(spark, table, tmp_path):
    for i in range(2):
        table.replace(make_key_value_df(spark, ("k", i)))
    previous_run_folder = tmp_path / "a table/data/of-an-earlier-run"
    previous_run_folder.mkdir()
    assert table.forget_earlier_versions() == [f"file:{previous_run_folder}"]
    assert len(list(previous_run_folder.parent.iterdir())) == 2 and collect_tuples(
        table.read()
    ) == [("k", 1)]
    with pytest.raises(KeyError):
        Files(spark, str(previous_run_folder)).discard(f"file:{previous_run_folder}")


def test_registered_external_files_are_not_modified(spark, table, tmp_path):
    df = make_key_value_df(spark, ("a", 1), ("b", 2))
    source_path = tmp_path / "raw 100%+é.parquet"
    df.toPandas().to_parquet(source_path)
    original_bytes = source_path.read_bytes()
    table.adopt(str(source_path), df.schema)
    table.merge(
        make_key_value_df(spark, ("a", 10)),
        stale=make_key_value_df(spark, ("a", 0)).select("key"),
    )
    assert sorted(collect_tuples(table.read())) == [("a", 10), ("b", 2)]
    assert source_path.read_bytes() == original_bytes


def test_registering_partitioned_data_preserves_partition_column(
    spark, table, tmp_path
):
    df = make_key_value_df(spark, ("a", 1), ("b", 2))
    df.write.partitionBy("key").parquet(str(tmp_path / "raw"))
    table.adopt(str(tmp_path / "raw"), df.schema)
    assert_same_rows(table.read(), df)


def test_unused_folders_lists_only_folders_unreferenced_by_recent_versions(spark, lake):
    table, folders = lake.table("ops", "log"), []
    for i in range(3):
        table.replace(make_key_value_df(spark, ("k", i)))
        folders += table.head.folders()
    orphan_folder = table.new_folder()
    make_key_value_df(spark, ("never", 0)).write.parquet(orphan_folder)
    (listed_table,) = lake.tables()
    assert set(listed_table.unused_folders(2)) == {folders[0], orphan_folder}
    assert set(listed_table.unused_folders(0)) == {*folders[:2], orphan_folder}


def test_catalog_reflects_published_tables_and_setup_is_idempotent(spark, lake):
    create_layers(lake, layer(spark, accounts=[account("a")]))
    create_layers(lake, layer(spark, accounts=[account("other")]))
    assert {"bronze", "silver", "gold"} <= {
        database.name for database in spark.catalog.listDatabases()
    }
    lake.bronze(ACCOUNTS).append(make_df(spark, ACCOUNTS.schema, [account("b")]))
    lake.publish()
    assert sorted(
        collect_tuples(spark.sql("SELECT account_id FROM bronze.crm_accounts"))
    ) == [("a",), ("b",)]
    assert spark.table("bronze.support_tickets").schema == TICKETS.schema


def test_scratch_space_uses_shared_folder_and_deletes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "theirs").write_text("kept")
    assert get_shared_folder(session) == str(tmp_path)
    with ScratchSpace(session) as scratch:
        assert scratch.keep(session.range(3)).count() == 3
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_exports_are_found_in_load_order(spark, tmp_path):
    for hour, name in [
        (20, "crm_accounts.1.csv"),
        (19, "crm_contracts.2.csv"),
        (19, "crm_accounts.10.csv"),
    ]:
        deliver_export(tmp_path, hour, name, "x")
    deliver_export(tmp_path, 19, "crm_accounts.9.csv", "x")
    deliver_export(tmp_path, 19, "notes.csv", "x")
    exports = find_exports(spark, str(tmp_path))
    assert [export.file_id for export in exports] == [9, 10, 2, 1]
    assert exports[0].delivered_at == datetime(2024, 3, 31, 19, tzinfo=timezone.utc)


def test_exports_in_inbox_root_form_one_delivery(spark, tmp_path):
    for name in ("crm_contracts.csv", "crm_accounts.csv"):
        Path(tmp_path / name).write_text("x\n")
    accounts, contracts = find_exports(spark, str(tmp_path))
    assert (accounts.spec, contracts.spec) == (ACCOUNTS, CONTRACTS)
    assert (
        accounts.delivered_at == contracts.delivered_at
        and accounts.file_id != contracts.file_id
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_fields_are_read_by_header_name_with_text_preserved(
    spark, tmp_path, line_end
):
    lines = [
        '\ufeff"subject",ticket_id',
        '" say ""hi"", \\\r\nnext\nline ",a',
        "N/A,b",
        "",
        "#é\\,c",
        "short",
        '"a,""b"",\n,c"',
        "x,d,extra",
        '"y,",e,',
    ]
    deliver_export(tmp_path, 19, "support_tickets.csv", *lines, line_end=line_end)
    records = read_records(spark, TICKETS, find_exports(spark, str(tmp_path)))
    assert collect_tuples(records, "ticket_id", "subject", "status", "ragged_text") == [
        ("a", ' say "hi", \\\r\nnext\nline ', None, None),
        ("b", None, None, None),
        ("c", "#é\\", None, None),
        (None, "short", None, None),
        (None, 'a,"b",\n,c', None, None),
        ("d", "x", None, "x,d,extra"),
        ("e", "y,", None, '"y,",e,'),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r"])
def test_long_header_is_not_truncated(spark, tmp_path, line_end):
    columns = ["ticket_id", "x" * 200_000, "subject"]
    deliver_export(
        tmp_path,
        19,
        "support_tickets.csv",
        ",".join(columns),
        "a,b,c",
        line_end=line_end,
    )
    assert find_exports(spark, str(tmp_path))[0].columns == columns


def test_export_with_single_line_records_is_split_across_partitions(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    deliver_export(
        tmp_path,
        19,
        "support_tickets.csv",
        "ticket_id",
        *map(str, range(3000)),
        line_end="\r\n",
    )
    records = read_records(
        spark, TICKETS, find_exports(spark, str(tmp_path), single_line=[TICKETS.name])
    )
    assert records.select(F.spark_partition_id()).distinct().count() > 4
    assert sorted(int(key) for (key,) in collect_tuples(records, "ticket_id")) == list(
        range(3000)
    )


@pytest.fixture
def database_rows(spark):
    rows = [
        ("a", " é😀\t" + "x" * 5000, Decimal("-0.50"), True),
        ("b", "", None, False),
        ("c", None, Decimal("1.01"), None),
    ]
    return make_df(
        spark, "id string, name string, amount decimal(10,2), flag boolean", rows
    )


def test_database_table_is_replaced_and_read_back_unchanged(spark, database_rows):
    database = Database.in_process(spark, "replaced")
    database.replace("scores", database_rows.withColumn("id", F.upper("id")), "id")
    database.replace("scores", database_rows, "id")
    assert_same_rows(database.read("scores"), database_rows)


def test_duplicate_rows_from_task_retry_are_not_published(
    spark, database_rows, monkeypatch
):
    original_write = Database._write
    pending_retries = [database_rows]

    def write_with_simulated_retry(database, df, table, mode):
        original_write(database, df, table, mode)
        if mode == "append" and pending_retries and pending_retries.pop():
            original_write(database, df.limit(1), table, mode)

    monkeypatch.setattr(Database, "_write", write_with_simulated_retry)
    database = Database.in_process(spark, "repeated")
    database.replace("scores", database_rows, "id")
    assert_same_rows(database.read("scores"), database_rows)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic names covering every four-item sequence of these characters.
    names = [
        "a" + "".join(chars)
        for chars in product(["\0", '"', "\\", "\r\n", ",", "b"], repeat=4)
    ]
    names_by_id = {str(i): name for i, name in enumerate(names)}
    with open(tmp_path / ACCOUNTS.file, "w", newline="") as csv_file:
        csv.writer(csv_file, lineterminator="\n").writerows(
            [("account_id", "company_name"), *names_by_id.items()]
        )
    records = read_records(spark, ACCOUNTS, find_exports(spark, str(tmp_path))).select(
        "account_id", "company_name"
    )
    assert dict(collect_tuples(records)) == names_by_id
    write_csv(records, str(tmp_path / "copy"))
    assert (
        dict(collect_tuples(read_csv(spark, str(tmp_path / "copy"), records.schema)))
        == names_by_id
    )
