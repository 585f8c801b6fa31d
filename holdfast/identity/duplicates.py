"""Detect likely duplicate accounts by the character trigram similarity of their company names.

Trigram sets are deduplicated before the similarity join, so each distinct set is compared only once regardless of
how many accounts share it.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.graph import connected_components
from holdfast.operators.joins import lookup
from holdfast.operators.similarity import find_similar_sets
from holdfast.sources.scratch import checkpointed

NAME_SIMILARITY_THRESHOLD = Fraction(4, 5)
ACCOUNTS_PER_BLOCK = 200


def _build_trigram_sets(accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the accounts with their trigram set ``id``, and the distinct sets with their ``members`` count."""
    trigrams = F.regexp_extract_all(F.lower("company_name"), F.lit(r"(?s)(?=(...))."))
    members = checkpointed(
        accounts.filter(F.length("company_name") >= 3)
        .select(
            "account_id",
            "email_domain",
            F.array_sort(F.array_distinct(trigrams)).alias("tokens"),
        )
        .withColumn(
            "id", F.unhex(F.substring(F.sha2(F.array_join("tokens", ""), 256), 1, 32))
        )
    )
    trigram_sets = members.groupBy("id", "tokens").agg(F.count("*").alias("members"))
    return members.drop("tokens"), checkpointed(trigram_sets)


def find_duplicate_pairs(
    accounts: DataFrame, threshold: Fraction = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return pairs of silver accounts whose name similarity meets the threshold, with a ``same_domain`` flag.

    The pair count is quadratic in the number of accounts sharing a name, so the join is salted into blocks to spread
    the work across tasks. Use ``find_duplicate_groups`` to get one row per account instead.
    """
    members, trigram_sets = _build_trigram_sets(accounts)
    block_counts = trigram_sets.select(
        "id", F.ceil(F.col("members") / ACCOUNTS_PER_BLOCK).alias("blocks")
    )
    salted_members = lookup(members, block_counts, "id").select(
        "id",
        F.pmod(F.xxhash64("account_id"), "blocks").alias("block"),
        "account_id",
        "email_domain",
    )
    self_pairs = trigram_sets.filter(F.col("members") > 1).select(
        F.col("id").alias("id_a"),
        F.col("id").alias("id_b"),
        F.lit(1.0).alias("similarity"),
    )
    pairs = find_similar_sets(
        trigram_sets.select("id", "tokens"), threshold
    ).unionByName(self_pairs)
    for side in "ab":
        pairs = lookup(
            pairs, block_counts.toDF(f"id_{side}", f"blocks_{side}"), f"id_{side}"
        )
        pairs = pairs.withColumn(
            f"block_{side}",
            F.explode(F.sequence(F.lit(0), F.col(f"blocks_{side}") - 1)),
        )
        side_members = salted_members.toDF(
            f"id_{side}", f"block_{side}", f"account_{side}", f"domain_{side}"
        )
        pairs = pairs.join(
            side_members.hint("shuffle_merge"), [f"id_{side}", f"block_{side}"]
        )
    return pairs.filter(
        (F.col("id_a") != F.col("id_b")) | (F.col("account_a") < F.col("account_b"))
    ).select(
        F.least("account_a", "account_b").alias("account_a"),
        F.greatest("account_a", "account_b").alias("account_b"),
        "similarity",
        (F.col("domain_a") == F.col("domain_b")).eqNullSafe(True).alias("same_domain"),
    )


def find_duplicate_groups(
    accounts: DataFrame, threshold: Fraction = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return each likely duplicate account with the minimum account id and size of its connected component."""
    members, trigram_sets = _build_trigram_sets(accounts)
    edges = find_similar_sets(trigram_sets.select("id", "tokens"), threshold).select(
        F.concat("id_a", "id_b").alias("group"),
        F.explode(F.array("id_a", "id_b")).alias("node"),
    )
    components = connected_components(checkpointed(edges)).withColumnRenamed(
        "node", "id"
    )
    group_id = F.coalesce("component", "id").alias("group")
    assignments = lookup(members, components, "id", "left").select(
        "account_id", group_id
    )
    groups = assignments.groupBy("group").agg(
        F.min("account_id").alias("keep_account_id"), F.count("*").alias("accounts")
    )
    return lookup(assignments, groups.filter(F.col("accounts") > 1), "group").drop(
        "group"
    )
