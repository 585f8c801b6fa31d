"""Cluster domains that share an organisation id, such as those of affiliates, former company names and typos.

``domain_activity`` and ``directory`` are read multiple times, so callers should materialize or checkpoint them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import zero_if_null
from holdfast.identity.domains import unmatched_domains
from holdfast.operators.graph import connected_components, find_nearest_sources
from holdfast.operators.joins import lookup, semi_join, union_all
from holdfast.sources.scratch import checkpointed


def _memberships(domain_activity: DataFrame) -> DataFrame:
    return domain_activity.select(
        F.col("org").alias("group"), F.col("email_domain").alias("node")
    )


def cluster_domains(domain_activity: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each domain with its cluster id (the minimum domain) and the cluster's domain and account counts."""
    components = connected_components(_memberships(domain_activity)).withColumnRenamed(
        "node", "email_domain"
    )
    domains = (
        union_all(
            [
                domain_activity.select("email_domain"),
                directory.select("email_domain", "accounts"),
            ],
            fill=True,
        )
        .groupBy("email_domain")
        .agg(F.sum("accounts").alias("accounts"))
        .join(components, "email_domain", "left")
        .withColumn("component", F.coalesce("component", "email_domain"))
    )
    clusters = domains.groupBy("component").agg(
        F.min("email_domain").alias("cluster_id"),
        F.count("*").alias("cluster_domains"),
        zero_if_null(F.sum("accounts")).alias("cluster_accounts"),
    )
    return lookup(domains, clusters, "component").drop("component", "accounts")


def recover_domains(domain_activity: DataFrame, directory: DataFrame) -> DataFrame:
    """Map each unmatched domain to the nearest account via shared organisation ids, or null if none is reachable."""
    unmatched = unmatched_domains(domain_activity, directory)
    # Every hop on a shortest path leads to an unmatched domain, so organisations without one can be pruned.
    relevant_orgs = (
        semi_join(domain_activity, unmatched.select("email_domain"))
        .select("org")
        .distinct()
    )
    sources = directory.select(
        F.col("email_domain").alias("node"), F.col("account_id").alias("label")
    )
    nearest = find_nearest_sources(
        checkpointed(_memberships(semi_join(domain_activity, relevant_orgs))), sources
    )
    return unmatched.join(
        nearest.toDF("email_domain", "account_id", "hops"), "email_domain", "left"
    ).select("email_domain", "account_id", "hops", "events", "tickets")


def with_recovered_domains(directory: DataFrame, recovered: DataFrame) -> DataFrame:
    """Extend the directory with a mapping from each recovered domain to its nearest account."""
    columns = ("email_domain", "account_id")
    return directory.select(*columns).unionByName(recovered.select(*columns).dropna())
