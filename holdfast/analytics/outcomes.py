"""Evaluation of churn scores against observed outcomes. ``outcomes`` has at most one row per account."""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import days_until
from holdfast.functions.numbers import MONEY_TOTAL_TYPE, clamp, sum_money, percent
from holdfast.operators.joins import union_all
from holdfast.operators.ranking import rows_through_current
from holdfast.scoring.rules import SIGNALS


def join_known_outcomes(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    return scores.join(outcomes.filter(F.isnotnull("churned")), "account_id")


def score_backtest(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute precision, recall and true-positive MRR at each score threshold. Windows see one row per score."""
    per_score = (
        join_known_outcomes(scores, outcomes)
        .groupBy(F.col("churn_score").alias("threshold"))
        .agg(
            F.count("*").alias("accounts"),
            F.count_if("churned").alias("cancelled"),
            sum_money("mrr", F.col("churned")).alias("mrr"),
        )
    )
    at_or_above = rows_through_current(Window.orderBy(F.desc("threshold")))
    flagged = F.sum("accounts").over(at_or_above)
    true_positives = F.sum("cancelled").over(at_or_above)
    return per_score.select(
        "threshold",
        flagged.alias("flagged"),
        true_positives.alias("caught"),
        percent(true_positives, flagged).alias("precision_pct"),
        percent(true_positives, F.sum("cancelled").over(Window.partitionBy())).alias(
            "recall_pct"
        ),
        F.sum("mrr").over(at_or_above).cast(MONEY_TOTAL_TYPE).alias("mrr_caught"),
    )


def signal_correlation(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute Pearson correlations between the signals, churn score and churn outcome, excluding nulls pairwise."""
    variables = sorted([*SIGNALS, "churn_score", "churned"])
    values = scores.join(outcomes, "account_id", "left").select(
        *(F.col(name).cast("double") for name in variables)
    )
    # An all-null row does not affect the aggregates, but ensures every pair has an output row when the input is empty.
    null_row = scores.sparkSession.range(1, numPartitions=1).select()
    pairs = [
        F.struct(
            F.lit(a).alias("variable_a"),
            F.lit(b).alias("variable_b"),
            F.col(a).alias("a"),
            F.col(b).alias("b"),
        )
        for a, b in combinations(variables, 2)
    ]
    # Merging partial aggregates can give a constant column a tiny variance, so detect constants with min and max.
    a, b = (
        F.when(F.isnotnull(other), F.col(name))
        for name, other in (("a", "b"), ("b", "a"))
    )
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = F.try_divide(
        F.regr_sxy("a", "b"), F.sqrt(F.regr_sxx("a", "b") * F.regr_syy("a", "b"))
    )
    return (
        union_all([values, null_row], fill=True)
        .select(F.inline(F.array(*pairs)))
        .groupBy("variable_a", "variable_b")
        .agg(
            F.regr_count("a", "b").alias("accounts"),
            F.when(both_vary, clamp(pearson, -1, 1)).alias("correlation"),
        )
    )


def retention_curves(scores: DataFrame, outcomes: DataFrame, as_of: date) -> DataFrame:
    """Compute a Kaplan-Meier curve per risk level. Accounts that had not churned when last observed are censored."""
    daily_outcomes = (
        join_known_outcomes(scores, outcomes.filter(F.col("outcome_date") > as_of))
        .groupBy("risk_level", days_until("outcome_date", as_of).alias("day_no"))
        .agg(
            F.count_if("churned").alias("cancelled"),
            F.count_if(~F.col("churned")).alias("censored"),
        )
    )
    window = Window.partitionBy("risk_level")
    exposed = F.sum(F.col("cancelled") + F.col("censored")).over(
        rows_through_current(window.orderBy(F.desc("day_no")))
    )
    survival = F.product(1 - F.col("cancelled") / F.col("exposed")).over(
        rows_through_current(window.orderBy("day_no"))
    )
    risk_table = daily_outcomes.select(
        "risk_level", "day_no", exposed.alias("exposed"), "cancelled", "censored"
    )
    return risk_table.withColumn("survival", survival)
