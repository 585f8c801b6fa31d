"""Summary metrics shown at the top of each report.

``scope`` is ``overall`` for the manager's report and ``owner`` for the others. The overall report always exists
and is the only one that includes accounts without an owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.display import currency_text
from holdfast.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from holdfast.operators.joins import union_all
from holdfast.scoring.gold import has_risk_level
from holdfast.scoring.rules import LEVELS

OVERALL, OWNER = "overall", "owner"


def compute_report_metrics(scores: DataFrame) -> DataFrame:
    """Aggregate scores to one row per report.

    Each row has the total account count, plus counts (``n_alto``, ...) and MRR (``mrr_alto``, ...) by risk level.
    ``mrr_risco`` is the combined MRR of high- and medium-risk accounts.
    """
    # An all-null row affects no aggregate, but ensures the rollup emits the overall row for empty input.
    placeholder_row = scores.sparkSession.range(1, numPartitions=1).select()
    return (
        union_all(
            [scores.select("cs_owner", "risk_level", "mrr"), placeholder_row], fill=True
        )
        .rollup("cs_owner")
        .agg(
            F.when(F.grouping("cs_owner") == 1, OVERALL)
            .otherwise(OWNER)
            .alias("scope"),
            F.count("risk_level").alias("accounts"),
            *(
                F.count_if(has_risk_level(level)).alias(f"n_{level.lower()}")
                for level in LEVELS
            ),
            *(
                sum_money("mrr", has_risk_level(level)).alias(f"mrr_{level.lower()}")
                for level in LEVELS
            ),
        )
        .filter((F.col("scope") == OVERALL) | F.isnotnull("cs_owner"))
        .withColumn(
            "mrr_risco", (F.col("mrr_alto") + F.col("mrr_medio")).cast(MONEY_TOTAL_TYPE)
        )
    )


def headline(metrics: DataFrame) -> DataFrame:
    """Select each report's headline metrics: account counts by risk level and MRR at risk."""
    return metrics.select(
        "scope", "cs_owner", "accounts", "n_alto", "n_medio", "n_baixo", "mrr_risco"
    )


def level_boxes() -> Column:
    """Build an array of the three risk level boxes from a ``compute_report_metrics`` row, including empty levels."""
    boxes = [
        F.struct(
            F.lit(level).alias("risk_level"),
            F.col(f"n_{level.lower()}").alias("accounts"),
            F.col(f"mrr_{level.lower()}").alias("mrr_total"),
            currency_text(F.col(f"mrr_{level.lower()}")).alias("mrr_text"),
        )
        for level in LEVELS
    ]
    return F.array(*boxes)


def level_totals(metrics: DataFrame) -> DataFrame:
    """Return account counts and MRR, with one row per report and risk level."""
    return metrics.select("scope", "cs_owner", F.inline(level_boxes()))
