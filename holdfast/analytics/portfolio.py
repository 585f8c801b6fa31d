"""Portfolio risk analytics: scored accounts by risk level, owner, segment and signal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import (
    MONEY_TOTAL_TYPE,
    first_match,
    sum_money,
    zero_if_null,
    percent,
    rounded_ratio,
)
from holdfast.operators.ranking import with_running_totals, top_n_per_group
from holdfast.scoring.gold import (
    has_risk_level,
    cap_score,
    is_at_risk,
    risk_level_for_score,
    priority_order,
    total_points,
)
from holdfast.scoring.rules import DEFAULT_RULES, HIGH, LEVELS, SIGNALS, ScoringRules

CUBE_DIMENSIONS = ("segment", "plan", "industry", "country")
HIGH_RISK_COLUMNS = (
    "risk_rank",
    "company_name",
    "cs_owner",
    "plan",
    "mrr",
    "risk_level",
    "churn_score",
    *SIGNALS,
)


def risk_level_counts(*aliases: str) -> list[Column]:
    """Return one account count aggregate per alias, for high, medium and low risk in that order."""
    return [
        F.count_if(has_risk_level(level)).alias(alias)
        for level, alias in zip(LEVELS, aliases)
    ]


def percent_of_total(column: str) -> Column:
    """Return each row's percentage of the column total. Uses an unpartitioned window, so only use on small results."""
    return percent(F.col(column), F.sum(column).over(Window.partitionBy()))


def revenue_at_risk(scores: DataFrame) -> DataFrame:
    """Return the account count, MRR and share of total MRR per risk level, ordered by MRR descending."""
    return (
        scores.groupBy("risk_level")
        .agg(F.count("*").alias("total_contas"), F.sum("mrr").alias("mrr_total"))
        .withColumn("pct_mrr", percent_of_total("mrr_total"))
        .orderBy(F.desc_nulls_first("mrr_total"))
    )


def owner_ranking(scores: DataFrame) -> DataFrame:
    """Rank owners by high-risk MRR. Owners with no high-risk accounts have a null total and sort first."""
    return (
        scores.groupBy("cs_owner")
        .agg(
            F.count("*").alias("total_carteira"),
            *risk_level_counts("contas_alto", "contas_medio", "contas_baixo"),
            F.sum(F.when(has_risk_level(HIGH), F.col("mrr"))).alias("mrr_em_risco"),
        )
        .withColumn(
            "pct_carteira_em_risco",
            percent(F.col("contas_alto"), F.col("total_carteira")),
        )
        .orderBy(F.desc_nulls_first("mrr_em_risco"), "cs_owner")
    )


def segment_plan_risk(scores: DataFrame) -> DataFrame:
    """Count accounts by risk level per segment and plan, ordered by descending high-risk share within each segment."""
    return (
        scores.groupBy("segment", "plan")
        .agg(
            F.count("*").alias("total_contas"),
            *risk_level_counts("alto", "medio", "baixo"),
        )
        .withColumn("pct_alto", percent(F.col("alto"), F.col("total_contas")))
        .orderBy(F.asc_nulls_last("segment"), F.desc("pct_alto"), "plan")
    )


def signal_contribution(scores: DataFrame) -> DataFrame:
    """Return each signal's mean and share of the mean score per risk level. The score cap can push shares over 100%."""
    return (
        scores.groupBy("risk_level")
        .agg(
            F.count("*").alias("total_contas"),
            *(
                rounded_ratio(F.sum(name), F.count("*")).alias(f"avg_{name}")
                for name in (*SIGNALS, "churn_score")
            ),
            *(
                percent(F.sum(name), F.sum("churn_score")).alias(
                    name.replace("sinal", "pct")
                )
                for name in SIGNALS
            ),
        )
        .orderBy(F.desc("avg_churn_score"))
    )


def high_risk_accounts(gold: DataFrame) -> DataFrame:
    """Return all high-risk accounts and their signals, ordered by rank.

    Sorting by rank alone would cause skew by sending all tied accounts to a single task.
    """
    return (
        gold.filter(has_risk_level(HIGH))
        .orderBy(*priority_order())
        .select(*HIGH_RISK_COLUMNS)
    )


def priority_worklist(gold: DataFrame) -> DataFrame:
    """Return all accounts in outreach priority order, with a running total of MRR."""
    columns = ("account_id", "risk_rank", "churn_score", "mrr")
    totals = {"priority_no": F.lit(1), "running_mrr": F.col("mrr")}
    return (
        with_running_totals(gold.select(*columns), priority_order(), totals)
        .select("priority_no", *columns, F.col("running_mrr").cast(MONEY_TOTAL_TYPE))
        .orderBy("priority_no")
    )


def owner_top_accounts(scores: DataFrame, count: int = 10) -> DataFrame:
    """Return each owner's top ``count`` at-risk accounts by MRR."""
    candidates = scores.filter(
        is_at_risk() & F.isnotnull("cs_owner") & (F.col("mrr") > 0)
    )
    order_by = [F.desc("mrr"), F.desc("churn_score"), "account_id"]
    return top_n_per_group(candidates, ["cs_owner"], order_by, count, "place").select(
        "cs_owner",
        "place",
        "account_id",
        "company_name",
        "mrr",
        "churn_score",
        "risk_level",
    )


def risk_cube(
    scores: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Aggregate risk and MRR for every subset of the dimensions. ``rolled_up`` is the ``grouping_id`` bitmask.

    Accounts are pre-aggregated at the finest grain, so the cube expands those groups instead of every account row.
    """
    pre_aggregated = scores.groupBy(*dimensions).agg(
        F.count("*").alias("accounts"),
        *risk_level_counts("n_alto", "n_medio"),
        sum_money("mrr").alias("mrr_total"),
        sum_money("mrr", is_at_risk()).alias("mrr_risco"),
    )
    count_cols = ("accounts", "n_alto", "n_medio")
    amount_cols = ("mrr_total", "mrr_risco")
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in count_cols),
            *(sum_money(name).alias(name) for name in amount_cols),
        )
        .select("rolled_up", *dimensions, *count_cols, *amount_cols)
    )


def signal_what_if(
    scores: DataFrame,
    factors: Sequence[int] = (0, 2),
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Simulate risk level transitions when one signal at a time is multiplied by each factor.

    Accounts with the same four signal values get the same result, so scenarios run on the few distinct combinations.
    """
    combinations = scores.groupBy(*SIGNALS, F.col("risk_level").alias("old_level")).agg(
        F.count("*").alias("accounts"), F.sum("mrr").alias("mrr")
    )
    scenarios = [
        F.struct(
            F.lit(name).alias("signal_name"),
            F.lit(factor).alias("factor"),
            (total_points() + F.col(name) * (factor - 1)).alias("points"),
        )
        for name in SIGNALS
        for factor in factors
    ]
    return (
        combinations.select(
            "old_level", "accounts", "mrr", F.inline(F.array(*scenarios))
        )
        .withColumn(
            "new_level", risk_level_for_score(cap_score(F.col("points"), rules), rules)
        )
        .groupBy("signal_name", "factor", "old_level", "new_level")
        .agg(F.sum("accounts").alias("accounts"), sum_money("mrr").alias("mrr_total"))
    )


def mrr_movements(scores_before: DataFrame, live_after: DataFrame) -> DataFrame:
    """Compute gained, lost, expansion and contraction MRR between scored accounts and a later set of live accounts."""
    before = scores_before.select(
        "account_id", "risk_level", zero_if_null("mrr").alias("before")
    )
    after = live_after.select("account_id", zero_if_null("mrr").alias("after"))
    movement = first_match(
        [
            (F.isnull("before"), "gained"),
            (F.isnull("after"), "lost"),
            (F.col("after") > F.col("before"), "expansion"),
            (F.col("after") < F.col("before"), "contraction"),
        ],
        "unchanged",
    )
    return (
        before.join(after, "account_id", "full")
        .groupBy(movement.alias("movement"), "risk_level")
        .agg(
            F.count("*").alias("accounts"),
            sum_money("before").alias("mrr_before"),
            sum_money("after").alias("mrr_after"),
        )
        .withColumn(
            "mrr_change",
            (F.col("mrr_after") - F.col("mrr_before")).cast(MONEY_TOTAL_TYPE),
        )
    )
