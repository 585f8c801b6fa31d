"""Cleaning of free text and e-mail addresses. Trimming removes spaces only; tabs are preserved."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased placeholders that users enter for missing values.
NULL_PLACEHOLDERS = ("", "n/a", "na", "null", "none", "-", "--", "undefined", "(blank)")

_WORD_DELIMITERS = "- "


def text_array(values: Iterable[str]) -> Column:
    """Build a constant array of single-line strings. Unlike ``lit(list)``, this sends them all in one JVM call."""
    return F.split(F.lit("\n".join(values)), "\n")


def is_one_of(text: Column, values: Iterable[str]) -> Column:
    return F.array_contains(text_array(values), text)


def normalized(text: Column | str) -> Column:
    """Trim and lower-case the text."""
    return F.lower(F.trim(text))


def is_placeholder(text: Column | str) -> Column:
    """Return whether the text is a placeholder, or null for null input."""
    return is_one_of(normalized(text), NULL_PLACEHOLDERS)


def title_case(text: Column | str) -> Column:
    """Capitalise every run of letters and digits: ``mid-SIZE b2b`` becomes ``Mid-Size B2b``.

    ``initcap`` only treats spaces as word boundaries, so a marker ending in a space is inserted after each non-space
    separator and then removed. Literal hyphens get a marker too, so they are never mistaken for one.
    """
    delimited = F.regexp_replace(text, r"[^\p{L}\p{Nd} ]", "$0" + _WORD_DELIMITERS)
    return F.replace(F.initcap(delimited), F.lit(_WORD_DELIMITERS))


def clean_name(text: Column | str) -> Column:
    """Trim a proper name, replacing placeholders with null."""
    return F.when(~is_placeholder(text), F.trim(text))


def clean_label(text: Column | str) -> Column:
    """Trim and title-case a category label, replacing placeholders with null."""
    return F.when(~is_placeholder(text), title_case(F.trim(text)))


def is_address(text: Column | str) -> Column:
    """Return whether the text looks like an e-mail address (contains ``@``)."""
    return F.contains(text, F.lit("@"))


def email_domain(address: Column | str) -> Column:
    """Extract the second ``@``-separated field of the normalised address, or an empty string if there is none."""
    # Avoid split_part: this runs on every event, and it would compile a regular expression per row.
    domain = F.substring_index(F.substring_index(F.rtrim(address), "@", 2), "@", -1)
    return F.when(~is_address(address), "").otherwise(F.lower(domain))


def usable_domain(address: Column | str) -> Column:
    """Return the address's domain, or null if it is empty or a placeholder."""
    domain = email_domain(address)
    return F.when(~is_one_of(domain, NULL_PLACEHOLDERS), domain)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
