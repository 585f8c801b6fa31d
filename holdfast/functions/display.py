"""Formatting of amounts, dates and names for reports and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ampersand must come first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def currency_text(amount: Column) -> Column:
    """Format an amount as whole reais with dots as thousands separators: 1234567.99 becomes ``R$ 1.234.567``."""
    return F.concat(
        F.lit("R$ "), F.translate(F.format_number(amount.cast("long"), 0), ",", ".")
    )


def format_date(date_col: Column) -> Column:
    return F.date_format(date_col, "dd/MM/yyyy")


def format_date_stamp(date_col: Column) -> Column:
    return F.date_format(date_col, "yyyyMMdd")


def report_name(owner: Column, report_date: Column) -> Column:
    """Return the display name of an owner's report, or of the overall report if the owner is null."""
    slug = F.coalesce(F.translate(F.lower(owner), " ", "_"), F.lit("resumo_geral"))
    return F.concat(F.lit("churn_"), slug, F.lit("_"), format_date_stamp(report_date))


def report_folder(owner: Column) -> Column:
    """Return a path-safe report folder name: a readable slug plus a hash to avoid collisions between similar names."""
    slug = F.substring(F.regexp_replace(F.lower(owner), "[^a-z0-9]+", "_"), 1, 40)
    return F.coalesce(
        F.concat(slug, F.lit("-"), F.substring(F.sha2(owner, 256), 1, 32)),
        F.lit("overall"),
    )


def html_escaped(text: Column) -> Column:
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
