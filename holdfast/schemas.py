"""Bronze table definitions: schemas, keys and load constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
BOOLEAN = BooleanType()
MONEY = DecimalType(10, 2)
TIMESTAMP = TimestampType()

ISO_DATE_FORMAT = "yyyy-MM-dd"


def build_schema(columns: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns, preserving the mapping's order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Schema and validation constraints for a source table's export files.

    A null in a ``required`` column rejects the file; a null in a ``needed`` column only excludes the row from silver.
    ``digit_columns`` and ``time_columns`` are stored as strings but validated as whole numbers and times of day.
    ``account_column``, if set, is a foreign key to an account that is already loaded. ``key`` defaults to the first
    column and ``file`` to ``<name>.csv``.
    """

    name: str
    columns: Mapping[str, DataType]
    required: tuple[str, ...] = ()
    needed: tuple[str, ...] = ()
    digit_columns: tuple[str, ...] = ()
    time_columns: tuple[str, ...] = ()
    account_column: str | None = None
    date_format: str = ISO_DATE_FORMAT
    key: str = ""
    file: str = ""

    def __post_init__(self):
        object.__setattr__(self, "key", self.key or next(iter(self.columns)))
        object.__setattr__(self, "file", self.file or f"{self.name}.csv")
        if (
            unknown_columns := {self.key, *self.required, *self.needed}
            - self.columns.keys()
        ):
            raise ValueError(f"table {self.name} has no column {min(unknown_columns)}")

    @property
    def schema(self) -> StructType:
        """The stored schema: the export's columns plus ``ingested_at``, the time the key was first loaded."""
        return build_schema({**self.columns, "ingested_at": TIMESTAMP})

    @property
    def number_columns(self) -> list[str]:
        numeric_columns = [
            name
            for name, data_type in self.columns.items()
            if isinstance(data_type, NumericType)
        ]
        return [*self.digit_columns, *numeric_columns]

    def columns_of(self, target_type: DataType) -> list[str]:
        return [
            name for name, data_type in self.columns.items() if data_type == target_type
        ]


ACCOUNTS = TableSpec(
    name="crm_accounts",
    columns={
        "account_id": TEXT,
        "company_name": TEXT,
        "billing_email": TEXT,
        "segment": TEXT,
        "industry": TEXT,
        "country": TEXT,
        "employee_count": TEXT,
        "plan": TEXT,
        "mrr": MONEY,
        "status": TEXT,
        "cs_owner": TEXT,
        "created_date": DATE,
        "health_score": INT,
        "nps_score": INT,
        "last_qbr_date": DATE,
    },
    required=("company_name", "billing_email"),
    needed=("account_id",),
    digit_columns=("employee_count",),
)

CONTRACTS = TableSpec(
    name="crm_contracts",
    columns={
        "contract_id": TEXT,
        "account_id": TEXT,
        "plan": TEXT,
        "start_date": DATE,
        "end_date": DATE,
        "arr": MONEY,
        "renewal_status": TEXT,
        "payment_status": TEXT,
        "auto_renew": BOOLEAN,
        "contract_owner": TEXT,
    },
    required=("account_id",),
    needed=("contract_id", "start_date", "end_date"),
    account_column="account_id",
)

EVENTS = TableSpec(
    name="user_activity_events",
    columns={
        "event_id": TEXT,
        "org_id": TEXT,
        "admin_email": TEXT,
        "user_id": TEXT,
        "event_type": TEXT,
        "event_date": DATE,
        "event_time": TEXT,
        "session_id": TEXT,
        "platform": TEXT,
        "feature_module": TEXT,
        "duration_sec": INT,
    },
    required=("org_id", "admin_email"),
    needed=("event_id", "org_id", "event_date"),
    time_columns=("event_time",),
)

TICKETS = TableSpec(
    name="support_tickets",
    columns={
        "ticket_id": TEXT,
        "org_id": LONG,
        "requester_email": TEXT,
        "subject": TEXT,
        "category": TEXT,
        "priority": TEXT,
        "status": TEXT,
        "created_date": DATE,
        "resolved_date": DATE,
        "resolution_days": INT,
        "satisfaction": INT,
        "assigned_agent": TEXT,
        "reopened": BOOLEAN,
    },
    required=("org_id", "requester_email"),
    needed=("ticket_id",),
)

# In load order: contracts reference accounts, so accounts load first.
SOURCE_TABLES = (ACCOUNTS, CONTRACTS, EVENTS, TICKETS)
SPECS_BY_NAME = {spec.name: spec for spec in SOURCE_TABLES}

# Inputs that are not loaded from exports: account churn outcomes and the owner address list.
OUTCOMES_SCHEMA = build_schema(
    {"account_id": TEXT, "churned": BOOLEAN, "outcome_date": DATE}
)
RECIPIENT_LINES_SCHEMA = build_schema({"line_no": LONG, "line_text": TEXT})


def parallel_load_groups(specs: Sequence[TableSpec]) -> list[list[TableSpec]]:
    """Split the tables into independent groups that can be loaded in parallel."""
    account_group = [spec for spec in specs if spec is ACCOUNTS or spec.account_column]
    return [account_group, *([spec] for spec in specs if spec not in account_group)]


class Layer(NamedTuple):
    """The four source tables in the bronze or silver layer, in ``SOURCE_TABLES`` order."""

    accounts: DataFrame
    contracts: DataFrame
    events: DataFrame
    tickets: DataFrame
