"""Tests for URL filtering. All URLs and rules are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.url_filter import apply_url_rules
from tests.llm.corpus import run_reference_sql
from tests.support import assert_same_rows, final_plan, make_df, collect_tuples

RULES_SCHEMA = "host string, path string, verdict string"


def brute_force_verdict(url, rules):
    host_and_path = re.split("[?#]", url.partition("://")[2])[0] if url else ""
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return url, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_verdicts_match_brute_force_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "23",
        }
    )
    rng = random.Random(0)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/xy", "/😀"], k=rng.randint(0, 3)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [f"http://{generate_host()}{generate_path()}" for _ in range(1500)] + [
        f"ftp://A.b/x/{page}?q" for page in range(1000)
    ]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "x://a?/x",
        "x://a#/x",
        "x://.a/",
        "x://a./",
        "x://É/",
        "x://b/\n://a/",
    ]
    urls += ["x://" + "a." * 5000 + "b" + "/x" * 5000]
    pages = make_df(spark, "url string", zip(urls)).withColumns(
        dict.fromkeys(["host", "rule", "key", "stack"], F.lit(1))
    )
    verdicts = apply_url_rules(pages, make_df(spark, RULES_SCHEMA, rules))
    expected = Counter(brute_force_verdict(url, rules) for url in urls)
    assert (
        Counter(collect_tuples(verdicts, "url", "host", "path", "rule", "verdict"))
        == expected
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", final_plan(verdicts)
    )


def test_handles_edge_case_rules_and_empty_tables(spark):
    pages = make_df(
        spark, "url string", [("x://a.example",), ("x://b.example/",), (None,)]
    )
    edge_case_rules = [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("A.Example", None, "allow"),
        ("b.example", "/", None),
    ]
    rules = make_df(spark, RULES_SCHEMA, edge_case_rules)
    assert Counter(
        collect_tuples(apply_url_rules(pages, rules, "block"), "rule", "verdict")
    ) == {
        ("a.example", "allow"): 1,
        (None, "block"): 2,
    }
    assert (
        collect_tuples(apply_url_rules(pages, rules.limit(0)), "verdict")
        == [("allow",)] * 3
    )
    assert apply_url_rules(pages.limit(0), rules).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    assert_same_rows(
        queries.url_verdicts(spark, sf_dir), run_reference_sql("url_verdicts", sf_dir)
    )
