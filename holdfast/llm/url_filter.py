"""Apply URL allowlists and blocklists of any size with a sort-merge range join using only DataFrame functions.

Reversing a host's labels turns ``www.example.net`` into ``net.example.www.``, so a domain and its subdomains form
the interval of keys that start with ``net.example.``. These intervals are either nested or disjoint. Rules and URLs
are sorted together, and a sweep-line pass tracks the stack of open intervals. The first pass finds the rule hosts
that match each URL, and the second finds the matching rule paths within each of those hosts.

Only distinct (host, path) pairs are scanned. Range partitioning spreads hot hosts across partitions, and the rules
are not broadcast.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup
from holdfast.operators.ranking import rows_before_current, rows_through_current
from holdfast.sources.scratch import checkpointed

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule`` and ``verdict`` columns for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path continues up
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule ``(host, path, verdict)`` matches its host and all subdomains by path prefix. The longest matching rule
    takes precedence, with ties broken by longer host and then by block over allow. If no rule matches, ``rule`` is
    null and the verdict is ``default``. A null rule path is treated as empty, and rules with no host or an unknown
    verdict are ignored. Each row of ``pages`` produces exactly one output row, so duplicates are preserved.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", URL_PARTS_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path}).drop(
        "rule", "verdict"
    )
    rules = (
        rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )

    distinct_urls = pages.select("host", "path").distinct()
    rule_hosts = rules.select(
        _host_key("host").alias("key"), F.col("host").alias("value")
    ).distinct()
    host_matches = match_prefixes(
        distinct_urls.withColumn("key", _host_key("host")), rule_hosts
    ).select("host", "path", F.explode("stack").alias("rule_host"))

    rule = F.concat("host", "path")
    ranked = F.struct(
        F.length(rule).alias("size"),
        F.length("host").alias("host_size"),
        rule.alias("rule"),
        "verdict",
    )
    rule_paths = rules.select(_path_key("host").alias("key"), ranked.alias("value"))
    best_matches = (
        match_prefixes(
            host_matches.select("host", "path", _path_key("rule_host").alias("key")),
            rule_paths,
        )
        .filter(F.size("stack") > 0)
        .groupBy("host", "path")
        .agg(F.max(F.element_at("stack", -1)).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    return lookup(pages, best_matches, ["host", "path"], "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )


def match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``stack`` to each distinct point: the values of all prefixes that match its ``key``, shortest first.

    ``prefixes`` must have one ``value`` per ``key``. Each prefix has a stack of its enclosing prefixes and itself.
    Stacks are forward-filled in key order, and each point drops the entries that no longer match. Each partition is
    seeded with the last stack from the preceding partitions. Range boundaries come from sampling, so a checkpoint
    keeps them stable.
    """
    events = points.withColumn("is_point", F.lit(True)).unionByName(
        _build_prefix_stacks(prefixes).withColumn("is_point", F.lit(False)),
        allowMissingColumns=True,
    )
    sort_cols = ["key", "is_point", *(name for name in points.columns if name != "key")]
    partitioned = checkpointed(
        events.repartitionByRange(*sort_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    last_stack = F.last("stack", ignorenulls=True)
    initial_stacks = (
        partitioned.groupBy("slice")
        .agg(F.max_by("stack", F.when(~F.col("is_point"), F.col("key"))).alias("stack"))
        .select(
            "slice",
            last_stack.over(rows_before_current(Window.orderBy("slice"))).alias(
                "stack"
            ),
        )
    )
    sweep_window = Window.partitionBy("slice").orderBy(
        F.asc_nulls_first("key"), "is_point"
    )
    matching_entries = F.filter(
        "stack", lambda entry: F.col("key").startswith(entry["prefix"])
    )
    return (
        partitioned.unionByName(initial_stacks, allowMissingColumns=True)
        .withColumn("stack", last_stack.over(rows_through_current(sweep_window)))
        .filter("is_point")
        .select(
            *points.columns,
            F.coalesce(matching_entries["value"], F.array()).alias("stack"),
        )
    )


def _build_prefix_stacks(prefixes: DataFrame) -> DataFrame:
    """Build each prefix's stack of enclosing prefixes, including itself. The key length bounds the stack depth."""
    key_prefixes = F.transform(
        F.sequence(F.lit(1), F.length("key")), lambda length: F.left("key", length)
    )
    enclosing = lookup(
        prefixes.select("key", F.explode(key_prefixes).alias("prefix")),
        prefixes.withColumnRenamed("key", "prefix"),
        "prefix",
    )
    return enclosing.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("prefix", "value"))).alias("stack")
    )


def _ascii_lower(text_col: Column) -> Column:
    return F.translate(text_col, ascii_uppercase, ascii_lowercase)


def _host_key(host_col: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))


def _path_key(host_col: str) -> Column:
    """Build a composite key of reversed host and path, separated by ``#``.

    Parsed hosts and paths never contain ``#``, so keys for different hosts are never prefixes of each other.
    """
    return F.concat(_host_key(host_col), F.lit("#"), "path")
