"""A folder of Parquet source tables, with silver and gold tables derived on demand.

The functions in each package's ``queries`` module take a snapshot folder and are meant for ad hoc queries
on raw data. Scheduled runs use ``holdfast.plans`` and persist their tables in a lakehouse instead.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from holdfast.cleaning import silver
from holdfast.schemas import (
    ACCOUNTS,
    CONTRACTS,
    EVENTS,
    OUTCOMES_SCHEMA,
    RECIPIENT_LINES_SCHEMA,
    SOURCE_TABLES,
    TICKETS,
    Layer,
    TableSpec,
)
from holdfast.scoring import gold
from holdfast.sources.lakehouse import Lakehouse

AS_OF_SETTING = "spark.holdfast.asOf"
DEFAULT_AS_OF = "2024-03-31"


class Snapshot:
    """The tables at ``<folder>/<name>.parquet`` as of a date, which defaults to ``spark.holdfast.asOf``."""

    def __init__(self, spark: SparkSession, folder: str, as_of: date | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.as_of = as_of or date.fromisoformat(
            spark.conf.get(AS_OF_SETTING, DEFAULT_AS_OF)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def raw(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(self.path(spec.name))

    @cached_property
    def bronze(self) -> Layer:
        return Layer(*map(self.raw, SOURCE_TABLES))

    @cached_property
    def outcomes(self) -> DataFrame:
        """Account outcomes observed after the as-of date."""
        return self.spark.read.schema(OUTCOMES_SCHEMA).parquet(
            self.path("account_outcomes")
        )

    @cached_property
    def recipient_lines(self) -> DataFrame:
        return self.spark.read.schema(RECIPIENT_LINES_SCHEMA).parquet(
            self.path("recipient_lines")
        )

    @cached_property
    def accounts(self) -> DataFrame:
        return silver.clean_accounts(self.raw(ACCOUNTS))

    @cached_property
    def directory(self) -> DataFrame:
        return silver.build_domain_lookup(self.accounts)

    @cached_property
    def contracts(self) -> DataFrame:
        return silver.clean_contracts(self.raw(CONTRACTS), self.as_of)

    @cached_property
    def events(self) -> DataFrame:
        return silver.clean_events(self.raw(EVENTS), self.directory, self.as_of)

    @cached_property
    def tickets(self) -> DataFrame:
        return silver.clean_tickets(self.raw(TICKETS), self.directory)

    @cached_property
    def silver(self) -> Layer:
        return Layer(self.accounts, self.contracts, self.events, self.tickets)

    @cached_property
    def scores(self) -> DataFrame:
        """Unranked scores for active accounts, computed lazily in a single pass over recent events."""
        return gold.score_recent(self.silver, self.as_of)

    def ranked(self, *columns: str) -> DataFrame:
        """Return the given columns of the gold table, computing only what they depend on."""
        required_columns = dict.fromkeys(
            name for name in ("churn_score", *columns) if name != "risk_rank"
        )
        return gold.with_rank(self.scores.select(*required_columns)).select(*columns)

    @cached_property
    def gold(self) -> DataFrame:
        return gold.build_gold_from_bronze(self.bronze, self.as_of)

    def lakehouse(self) -> Lakehouse:
        """Create a lakehouse with this snapshot as its initial bronze layer, without copying or modifying files."""
        lake = Lakehouse.fresh(self.spark)
        for spec in SOURCE_TABLES:
            lake.bronze(spec).adopt(self.path(spec.name), spec.schema)
        return lake
