"""Recipient directory parsing and alert routing for account owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.text import strip_whitespace
from holdfast.reports.summaries import OWNER
from holdfast.schemas import RECIPIENT_LINES_SCHEMA
from holdfast.sources.literal import empty_table


def read_address_list(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a manually maintained ``name=address`` file as numbered lines. Return no rows if ``path`` is None."""
    if path is None:
        return empty_table(spark, RECIPIENT_LINES_SCHEMA)
    exploded_lines = F.posexplode(F.split("value", r"\R")).alias(
        "position", "line_text"
    )
    numbered_lines = spark.read.text(path, wholetext=True).select(exploded_lines)
    return numbered_lines.select(
        (F.col("position") + 1).cast("long").alias("line_no"), "line_text"
    )


def parse_recipient_directory(lines: DataFrame) -> DataFrame:
    """Parse ``name=address`` lines into one email address per owner.

    Lines without ``=`` are ignored. Duplicate names keep the last entry, even if its address is empty.
    """
    parts = F.split("line_text", "=", 2)
    return (
        lines.filter(F.col("line_text").contains("="))
        .groupBy(strip_whitespace(parts[0]).alias("cs_owner"))
        .agg(
            F.max_by(strip_whitespace(parts[1]), "line_no").alias("email"),
            F.max("line_no").alias("line_no"),
        )
    )


def with_owner_email(metrics: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each report owner's ``email``; null if the name has no exact match or the address is empty."""
    return metrics.join(
        directory.filter(F.col("email") != "").select("cs_owner", "email"),
        "cs_owner",
        "left",
    )


def build_owner_routing(metrics: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each owner's email address, portfolio size and whether an alert can be routed to them."""
    return (
        with_owner_email(metrics.filter(F.col("scope") == OWNER), directory)
        .select(
            "cs_owner",
            "email",
            F.isnotnull("email").alias("routed"),
            "accounts",
            "n_alto",
        )
        .orderBy("cs_owner")
    )
