"""Historical score backfills and transitions between risk levels."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import any_of, sum_money
from holdfast.operators.ranking import rank_by_score, rows_through_current
from holdfast.schemas import Layer
from holdfast.scoring import signals
from holdfast.scoring.gold import has_risk_level, with_score
from holdfast.scoring.rules import DEFAULT_RULES, HIGH, SIGNALS, ScoringRules
from holdfast.sources.scratch import ScratchSpace
from holdfast.sources.table import VersionedTable

DATES_PER_PASS = 13
_ACCOUNT_COLUMNS = ("account_id", "mrr", "health_score", "nps_score")
_SCORE_COLUMNS = ("risk_level", "churn_score", *SIGNALS)


def weekly_dates(end_date: date, weeks: int = 13) -> list[date]:
    """Return ``weeks`` dates at weekly intervals, in ascending order and ending on ``end_date``."""
    return [end_date - timedelta(weeks=offset) for offset in reversed(range(weeks))]


def score_dates(
    silver: Layer, dates: Sequence[date], rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Score every live account as of each date, with its current ``mrr``. ``silver`` must cover the latest date.

    Only the as-of date varies: statuses and ratings keep their current values. Each source is read once and
    aggregated for all dates in a single pass, so rows are exploded by date only after the joins.
    """

    def aggregate_by_date(
        df: DataFrame, measures_fn: Callable[..., Mapping[str, Column]], name: str
    ) -> DataFrame:
        measures_by_date = F.array(
            *(
                F.struct(*signals.alias_columns(measures_fn(day, rules)))
                for day in dates
            )
        )
        return df.groupBy("account_id").agg(measures_by_date.alias(name))

    in_lookback = any_of(signals.affects_score(day, rules) for day in dates)
    measures = (
        silver.accounts.filter(signals.is_live(rules))
        .select(*_ACCOUNT_COLUMNS)
        .join(
            aggregate_by_date(
                silver.events.filter(in_lookback), signals.engagement_measures, "usage"
            ),
            "account_id",
            "left",
        )
        .join(
            aggregate_by_date(silver.tickets, signals.support_measures, "support"),
            "account_id",
            "left",
        )
        .join(
            aggregate_by_date(silver.contracts, signals.contract_measures, "contracts"),
            "account_id",
            "left",
        )
        .select("*", F.posexplode(F.lit(list(dates))).alias("index", "as_of_date"))
        .withColumns(
            {
                name: F.get(name, F.col("index"))
                for name in ("usage", "support", "contracts")
            }
        )
        .select("as_of_date", *_ACCOUNT_COLUMNS, "usage.*", "support.*", "contracts.*")
    )
    return with_score(measures, rules).select(
        "as_of_date", "account_id", *_SCORE_COLUMNS, "mrr"
    )


def backfill_scores(
    history: VersionedTable,
    silver: Layer,
    dates: Sequence[date],
    rules: ScoringRules = DEFAULT_RULES,
    resume: bool = False,
) -> DataFrame:
    """Backfill ``history`` for the given dates, overwriting their existing rows, and return the table's contents.

    Dates are committed in batches. With ``resume``, dates already in the table are skipped.
    """
    history = VersionedTable(history.spark, history.path, by="as_of_date")
    stored_dates = set(history.notes.get("dates", ()))
    pending_dates = sorted(
        {day for day in dates if not (resume and day.isoformat() in stored_dates)}
    )
    for start in range(0, len(pending_dates), DATES_PER_PASS):
        batch_dates = pending_dates[start : start + DATES_PER_PASS]
        stored_dates.update(day.isoformat() for day in batch_dates)
        with ScratchSpace(history.spark) as scratch:
            scores = scratch.keep(score_dates(silver, batch_dates, rules).drop("mrr"))
            ranked_scores = rank_by_score(
                scores, "churn_score", "risk_rank", within=["as_of_date"]
            )
            history_rows = ranked_scores.select(
                "as_of_date", "account_id", "risk_rank", *_SCORE_COLUMNS
            )
            history.append(
                history_rows,
                replacing=list(map(date.isoformat, batch_dates)),
                dates=sorted(stored_dates),
            )
    return history.read()


def compute_level_transitions(scores: DataFrame) -> DataFrame:
    """Aggregate account counts and current MRR by risk level transition between consecutive ``score_dates`` dates."""
    window = Window.partitionBy("account_id").orderBy("as_of_date")
    transitions = scores.select(
        "as_of_date",
        "mrr",
        F.lag("risk_level").over(window).alias("from_level"),
        F.col("risk_level").alias("to_level"),
        (F.col("churn_score") - F.lag("churn_score").over(window)).alias(
            "score_change"
        ),
        (
            has_risk_level(HIGH)
            & (F.count_if(has_risk_level(HIGH)).over(rows_through_current(window)) == 1)
        ).alias("newly_high"),
    )
    return (
        transitions.filter(F.col("from_level").isNotNull())
        .groupBy("as_of_date", "from_level", "to_level")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("score_change").alias("score_change"),
            sum_money("mrr").alias("mrr_total"),
            F.count_if("newly_high").alias("first_time_alto"),
        )
    )
