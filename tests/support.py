"""Row builders and assertion helpers. All companies, people and addresses in the tests are fictional."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.definitions import load_sql_definition
from holdfast.schemas import (
    LONG,
    OUTCOMES_SCHEMA,
    RECIPIENT_LINES_SCHEMA,
    SOURCE_TABLES,
    TEXT,
    Layer,
    build_schema,
)
from holdfast.sources.archive import FILE_MANIFEST_SCHEMA, RECORD_TABLES
from holdfast.sources.table import VersionedTable

AS_OF = date(2024, 3, 31)
LOADED_AT = datetime(2024, 3, 31, 18, tzinfo=timezone.utc)

SCHEMAS = {
    **{spec.name: spec.schema for spec in SOURCE_TABLES},
    **{
        name: build_schema({"file_id": LONG, **dict.fromkeys(spec.columns, TEXT)})
        for spec, name in RECORD_TABLES.items()
    },
    "export_files": FILE_MANIFEST_SCHEMA,
    "recipient_lines": RECIPIENT_LINES_SCHEMA,
    "account_outcomes": OUTCOMES_SCHEMA,
}


def days_ago(days):
    return AS_OF - timedelta(days)


def hours_later(hours):
    return LOADED_AT + timedelta(hours=hours)


def account(key, **values):
    defaults = {
        "company_name": f"Firm {key}",
        "billing_email": f"pay@{key}.example",
        "status": "Active",
    }
    return {"account_id": key, **defaults, "ingested_at": LOADED_AT, **values}


def make_contract(key, account_key, **values):
    defaults = {
        "start_date": days_ago(200),
        "end_date": days_ago(-165),
        "renewal_status": "Renewed",
        "payment_status": "Current",
    }
    return {
        "contract_id": key,
        "account_id": account_key,
        **defaults,
        "ingested_at": LOADED_AT,
        **values,
    }


def make_event(key, account_key, **values):
    defaults = {
        "org_id": f"org-{account_key}",
        "admin_email": f"it@{account_key}.example",
        "user_id": key,
        "event_type": "login",
    }
    return {
        "event_id": key,
        **defaults,
        "event_date": AS_OF,
        "event_time": "12:00:00",
        "ingested_at": LOADED_AT,
        **values,
    }


def make_ticket(key, account_key, **values):
    defaults = {
        "org_id": 1,
        "requester_email": f"help@{account_key}.example",
        "priority": "Critical",
        "status": "Open",
    }
    return {
        "ticket_id": key,
        **defaults,
        "created_date": AS_OF,
        "ingested_at": LOADED_AT,
        **values,
    }


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. The schema may be a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def layer(spark, accounts=(), contracts=(), events=(), tickets=()):
    tables = zip(SOURCE_TABLES, (accounts, contracts, events, tickets))
    return Layer(*(make_df(spark, spec.schema, rows) for spec, rows in tables))


def write_snapshot(folder, base=None, **rows):
    """Write a Parquet snapshot of ``rows``, keyed by table name. Rows from the optional ``base`` snapshot come first."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(list(rows.get(name, ())), to_arrow_schema(schema))
        if base:
            table = pa.concat_tables(
                [pq.read_table(f"{base}/{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def deliver_export(inbox, hour, name, *lines, line_end="\n"):
    """Write a CSV export to the delivery folder for the given hour of the as-of date."""
    path = Path(inbox) / f"20240331T{hour:02d}0000Z" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return path


def run_reference_sql(name, folder, query="SELECT * FROM result", **tables):
    """Run a SQL definition against a snapshot in DuckDB. ``tables`` overrides snapshot tables by name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.register(
                table,
                (
                    tables[table]
                    if table in tables
                    else pq.read_table(f"{folder}/{table}.parquet")
                ),
            )
        return connection.sql(
            f"WITH result AS ({load_sql_definition(name)}) {query}"
        ).to_arrow_table()


def collect_tuples(rows, *columns):
    """Collect a DataFrame or Arrow table as a list of tuples, preserving row order."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual_counts = Counter(collect_tuples(actual, *exact_columns))
    expected_counts = Counter(collect_tuples(expected, *exact_columns))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (extra[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(extra)} rows too many, {len(missing)} missing"
    if float_columns:
        sort_keys = [(name, "ascending") for name in exact_columns]
        for actual_row, expected_row in zip(
            collect_tuples(actual.sort_by(sort_keys), *float_columns),
            collect_tuples(expected.sort_by(sort_keys), *float_columns),
        ):
            assert all(
                a == b or math.isclose(a, b, abs_tol=1e-12)
                for a, b in zip(actual_row, expected_row)
            )


def final_plan(rows):
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash partway through a job."""


@contextmanager
def stopping_at(table_name, skip=0):
    """Allow ``skip`` commits to the named table, then inject and expect a crash just before the next one."""
    original_commit = VersionedTable._commit
    attempted_versions = []

    def commit_or_crash(table, version):
        if table.path.endswith(table_name):
            attempted_versions.append(version)
            if len(attempted_versions) > skip:
                raise SimulatedCrash
        original_commit(table, version)

    with mock.patch.object(VersionedTable, "_commit", commit_or_crash), pytest.raises(
        SimulatedCrash
    ):
        yield
