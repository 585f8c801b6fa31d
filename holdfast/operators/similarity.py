"""Exact similarity joins. Candidates are joined on signatures, so cost scales with the number of near matches."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup
from holdfast.sources.scratch import checkpointed

TOKENS_PER_SIGNATURE = 4


def find_one_edit_pairs(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return all row pairs whose strings differ by one code point insertion, deletion or substitution.

    A signature hashes the prefix and suffix around a gap of zero or one characters. Two different strings share
    a signature if and only if their edit distance is 1. Strings must be unique within each side.
    """

    def with_signatures(df: DataFrame, text_col: str) -> DataFrame:
        positions = df.withColumn(
            "_at", F.explode(F.sequence(F.lit(0), F.length(text_col)))
        )
        prefix = F.substr(text_col, F.lit(1), "_at")
        signatures = [
            F.xxhash64("_at", prefix, F.substr(text_col, F.col("_at") + 1 + gap))
            for gap in (0, 1)
        ]
        return positions.select(
            *df.columns, F.explode(F.array(*signatures)).alias("_signature")
        )

    return (
        with_signatures(left, left_col)
        .join(with_signatures(right, right_col).hint("shuffle_merge"), "_signature")
        .drop("_signature")
        .distinct()
        .filter(F.levenshtein(left_col, right_col, 1) == 1)
    )


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(id_a, id_b, similarity)`` for distinct ``(id, tokens)`` sets with Jaccard similarity >= ``threshold``.

    With tokens sorted by ascending frequency, the first few shared tokens of two similar sets fall in a prefix of
    both. Every k-token combination from a set's prefix becomes a signature, so only sets that share several rare
    tokens become candidates (k-wise prefix filtering; Wang et al., SIGMOD 2016). For large sets, tokens are hashed
    into classes and combined within each class, which keeps the signature count linear in set size. Candidates are
    then verified against the full sets. ``sets`` is read twice.
    """
    if not Fraction(1, 2) <= threshold < 1:
        raise ValueError("the threshold must be at least 1/2 and below 1")
    k = min(TOKENS_PER_SIGNATURE, math.ceil(threshold / (1 - threshold)))
    sorted_sets = checkpointed(_sort_tokens_by_frequency(sets))
    size = F.size("tokens")

    # The smaller set in a pair determines the class count, so the larger needs signatures for each possible count.
    smaller = _build_signatures(
        sorted_sets,
        F.array(_token_class_count(size)),
        _ceil_fraction(size, 2 * threshold / (1 + threshold)),
        k,
    )
    min_match_size = _ceil_fraction(size, threshold)
    larger = _build_signatures(
        sorted_sets,
        F.array(_token_class_count(min_match_size), _token_class_count(size)),
        min_match_size,
        k,
    )
    min_overlap = _ceil_fraction(
        F.col("a.size") + F.col("b.size"), threshold / (1 + threshold)
    )
    candidates = (
        smaller.alias("a")
        .join(larger.alias("b").hint("shuffle_merge"), "signature")
        .filter(F.struct("a.size", "a.id") < F.struct("b.size", "b.id"))
        .filter(F.least("a.most_shared", "b.most_shared") >= min_overlap)
        .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"))
        .distinct()
    )
    pairs = lookup(
        lookup(candidates, sorted_sets.toDF("id_a", "a"), "id_a"),
        sorted_sets.toDF("id_b", "b"),
        "id_b",
    )
    overlap = F.size(F.array_intersect("a", "b"))
    union_size = F.size("a") + F.size("b") - overlap
    matches = pairs.filter(overlap >= _ceil_fraction(union_size, threshold))
    return matches.select("id_a", "id_b", (overlap / union_size).alias("similarity"))


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(count * fraction)`` using integer arithmetic."""
    scaled = count.cast("long") * fraction.numerator + (fraction.denominator - 1)
    return F.call_function("div", scaled, F.lit(fraction.denominator)).cast("int")


def _token_class_count(size: Column) -> Column:
    """Return 1 for small sets, otherwise the power of two that gives 8 to 16 tokens per class."""
    return F.when(size < 32, 1).otherwise(
        F.pow(2, F.length(F.bin(size)) - 4).cast("int")
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    tokens = sets.select("id", F.explode("tokens").alias("token"))
    return (
        lookup(tokens, tokens.groupBy("token").count(), "token")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                "tokens"
            )
        )
    )


def _build_signatures(
    sorted_sets: DataFrame, class_counts: Column, min_overlap: Column, k: int
) -> DataFrame:
    """Generate each set's ``k``-token signatures, assuming a match shares at least ``min_overlap`` tokens.

    Among any ``num_classes * (k - 1) + 1`` shared tokens, at least ``k`` fall in the same class. ``most_shared`` is
    an upper bound on the overlap of two sets when the signature comes from those first shared tokens.
    """
    size = F.col("size")
    num_classes = F.col("classes")
    prefix_overlap = num_classes * (k - 1) + 1
    prefix = F.transform(
        F.slice("tokens", 1, size - min_overlap + prefix_overlap),
        lambda token, position: F.struct(
            F.xxhash64(token).alias("code"), position.alias("position")
        ),
    )
    class_tokens = F.filter(
        "front", lambda token: F.pmod(token["code"], num_classes) == F.col("class")
    )
    combinations = (
        sorted_sets.select(
            "*",
            F.size("tokens").alias("size"),
            F.explode(F.array_distinct(class_counts)).alias("classes"),
        )
        .withColumn("front", prefix)
        .withColumn("class", F.explode(F.sequence(F.lit(0), num_classes - 1)))
        .select("id", "size", "classes", class_tokens.alias("members"))
        .withColumns({"at": F.lit(-1), "signature": F.xxhash64(num_classes)})
        .filter(F.size("members") >= k)
    )
    selected_token = F.col("members")[F.col("at")]
    for remaining in range(k, 0, -1):
        combinations = combinations.withColumn(
            "at", F.explode(F.sequence(F.col("at") + 1, F.size("members") - remaining))
        )
        combinations = combinations.withColumn(
            "signature", F.xxhash64("signature", selected_token["code"])
        )
    num_skipped = F.greatest(selected_token["position"] + 1 - prefix_overlap, F.lit(0))
    return combinations.select(
        "signature", "id", "size", (size - num_skipped).alias("most_shared")
    )
