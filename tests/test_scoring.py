"""Cleaning and scoring tests with hand-computed results, to catch mistakes shared by the jobs and the reference SQL."""

from dataclasses import replace
from decimal import Decimal

import pytest

from holdfast.analytics import portfolio
from holdfast.cleaning.silver import build_silver_layer
from holdfast.reports.summaries import compute_report_metrics
from holdfast.scoring import history, signals
from holdfast.scoring.gold import build_gold_table, score_accounts
from holdfast.scoring.rules import DEFAULT_RULES, SIGNALS
from tests.support import (
    AS_OF,
    SimulatedCrash,
    account,
    days_ago,
    assert_same_rows,
    make_contract,
    make_event,
    hours_later,
    layer,
    make_ticket,
    collect_tuples,
)


def usage(account_id, *ages_in_days):
    return [
        make_event(f"{account_id}{i}", account_id, event_date=days_ago(age))
        for i, age in enumerate(ages_in_days)
    ]


@pytest.fixture(scope="module")
def bronze(spark):
    def make_account(account_id, owner, mrr, health, nps, status="Active"):
        return account(
            account_id,
            cs_owner=owner,
            mrr=Decimal(mrr),
            health_score=health,
            nps_score=nps,
            status=status,
        )

    return layer(
        spark,
        accounts=[
            make_account("a", "Kim", 1000, 10, 2),
            make_account("b", "Kim", 500, 45, None, "at risk"),
            make_account("c", "Lee", 300, 69, 7),
            make_account("d", "Lee", 150, None, 6),
            make_account("e", None, 50, 70, 10),
            make_account("f", "Lee", 900, 5, 0, "Churned"),
        ],
        contracts=[
            make_contract(
                "1",
                "a",
                payment_status="Overdue",
                renewal_status="Not Renewed",
                end_date=days_ago(-10),
            ),
            make_contract("2", "b", renewal_status="Pending", end_date=days_ago(-30)),
            make_contract("3", "d", payment_status="Overdue", end_date=days_ago(100)),
            make_contract("4", "e", renewal_status=None, end_date=days_ago(-10)),
            make_contract("5", "e", renewal_status="Pending", end_date=days_ago(-31)),
            make_contract(
                "6", "e", payment_status="Overdue", start_date=AS_OF, end_date=AS_OF
            ),
        ],
        events=usage("b", 30, 31, 45, 60)
        + usage("c", 61)
        + usage("d", 0, 1, 40, 41, 42, 43, -1)
        + usage("e", 0, 30),
        tickets=[
            make_ticket("1", "a", reopened=True, created_date=days_ago(30)),
            make_ticket("2", "a", reopened=True, created_date=days_ago(-1)),
            make_ticket("3", "a", created_date=None),
            make_ticket(
                "4",
                "b",
                priority="high",
                status="in progress",
                reopened=True,
                created_date=days_ago(31),
            ),
        ],
    )


@pytest.fixture(scope="module")
def gold(bronze):
    return build_gold_table(
        score_accounts(build_silver_layer(bronze, AS_OF), AS_OF)
    ).orderBy("account_id")


def test_scores_levels_and_ranks(gold):
    assert collect_tuples(
        gold,
        "account_id",
        *SIGNALS,
        "churn_score",
        "risk_level",
        "risk_rank",
        "engagement_change_pct",
    ) == [
        ("a", 30, 30, 35, 25, 100, "Alto", 1, None),
        ("b", 25, 15, 10, 15, 65, "Alto", 2, Decimal("-66.7")),
        ("c", 30, 0, 0, 5, 35, "Medio", 3, -100),
        ("d", 15, 0, 15, 5, 35, "Medio", 3, -50),
        ("e", 0, 0, 0, 0, 0, "Baixo", 5, 0),
    ]
    assert len(set(collect_tuples(gold, "scored_at"))) == 1


def test_portfolio_analytics_and_report_metrics(gold):
    assert collect_tuples(portfolio.revenue_at_risk(gold)) == [
        ("Alto", 2, 1500, 75),
        ("Medio", 2, 450, 22.5),
        ("Baixo", 1, 50, 2.5),
    ]
    ranking = collect_tuples(portfolio.owner_ranking(gold), "cs_owner", "mrr_em_risco")
    assert ranking == [(None, None), ("Lee", None), ("Kim", 1500)]
    high_risk, _, low_risk = collect_tuples(
        portfolio.signal_contribution(gold),
        "pct_engajamento",
        "pct_suporte",
        "pct_contrato",
        "pct_crm",
    )
    assert (list(map(str, high_risk)), set(low_risk)) == (
        ["33.3", "27.3", "27.3", "24.2"],
        {None},
    )
    assert dict(
        collect_tuples(compute_report_metrics(gold), "cs_owner", "mrr_risco")
    ) == {None: 1950, "Kim": 1500, "Lee": 450}


def test_scoring_rules_are_configurable(bronze):
    rules = replace(
        DEFAULT_RULES, live_statuses=("Churned",), silent_points=1, high_from=26
    )
    scores = score_accounts(build_silver_layer(bronze, AS_OF), AS_OF, rules)
    assert collect_tuples(scores, "account_id", "churn_score", "risk_level") == [
        ("f", 26, "Alto")
    ]


def test_event_deduplication_keeps_latest_valid_record(spark):
    accounts = [
        account("a"),
        account("b"),
        account("z", billing_email=" PAY@A.example"),
    ]
    events = [
        make_event("old", "a", user_id="moved", org_id="one"),
        make_event(
            "retry", "b", user_id="moved", org_id="one", ingested_at=hours_later(1)
        ),
        make_event("usable", "a", user_id="hidden", org_id="one"),
        make_event(
            "unusable",
            "nobody",
            user_id="hidden",
            org_id="one",
            ingested_at=hours_later(1),
        ),
        make_event("tie-2", "a", user_id=None, event_time=None),
        make_event("tie-1", "a", user_id=None, event_time=None),
        make_event(
            "other-case", "a", user_id=None, event_time=None, event_type="Login"
        ),
        make_event("subdomain", "www.a"),
    ]
    deduplicated_df = build_silver_layer(
        layer(spark, accounts, events=events), AS_OF
    ).events
    expected = [("other-case", "a"), ("retry", "b"), ("tie-1", "a"), ("usable", "a")]
    assert sorted(collect_tuples(deduplicated_df, "event_id", "account_id")) == expected


def test_account_has_no_history_when_its_only_event_is_superseded_by_retry(spark):
    shared_fields = {"user_id": "u", "org_id": "one", "event_date": days_ago(100)}
    events = [
        make_event("lost", "a", **shared_fields),
        make_event("won", "b", **shared_fields, ingested_at=hours_later(1)),
    ]
    scores = score_accounts(
        build_silver_layer(
            layer(spark, [account("a"), account("b")], events=events), AS_OF
        ),
        AS_OF,
    )
    assert dict(collect_tuples(scores, "account_id", "engagement_change_pct")) == {
        "a": None,
        "b": -100,
    }


def test_average_csat_uses_90_day_window(spark):
    ratings = [(90, 5), (0, 4), (-5, 4), (1, 4), (91, 1), (2, 6)]
    tickets = [
        make_ticket(str(age), "a", created_date=days_ago(age), satisfaction=rating)
        for age, rating in ratings
    ]
    cleaned_df = build_silver_layer(
        layer(spark, [account("a")], tickets=tickets), AS_OF
    ).tickets
    assert collect_tuples(
        signals.compute_support_signal(cleaned_df, AS_OF), "avg_csat_90d"
    ) == [(Decimal("4.3"),)]


def test_backfill_matches_regular_run_for_same_date(bronze, lake):
    history_df = history.backfill_scores(
        lake.table("gold", "history"),
        build_silver_layer(bronze, AS_OF),
        [days_ago(35), AS_OF],
    )
    backfilled_df = history_df.filter(history_df.as_of_date == days_ago(35)).drop(
        "as_of_date"
    )
    assert_same_rows(
        backfilled_df,
        build_gold_table(
            score_accounts(build_silver_layer(bronze, days_ago(35)), days_ago(35))
        ).select(*backfilled_df.columns),
    )


def test_backfill_resumes_and_rerun_overwrites_only_its_date(bronze, lake, monkeypatch):
    table = lake.table("gold", "history")
    silver = build_silver_layer(bronze, AS_OF)
    dates = [days_ago(7), AS_OF]
    original_score_dates = history.score_dates
    attempted_dates = []

    def crash_on_second_pass(silver, pass_dates, rules):
        attempted_dates.extend(pass_dates)
        if len(attempted_dates) == 2:
            raise SimulatedCrash
        return original_score_dates(silver, pass_dates, rules)

    monkeypatch.setattr(history, "DATES_PER_PASS", 1)
    monkeypatch.setattr(history, "score_dates", crash_on_second_pass)
    with pytest.raises(SimulatedCrash):
        history.backfill_scores(table, silver, dates)
    history.backfill_scores(table, silver, dates, resume=True)
    assert attempted_dates == [days_ago(7), AS_OF, AS_OF]
    history_df = history.backfill_scores(
        table, silver, [AS_OF], replace(DEFAULT_RULES, live_statuses=("Churned",))
    )
    assert dict(collect_tuples(history_df.groupBy("as_of_date").count())) == {
        days_ago(7): 5,
        AS_OF: 1,
    }
