"""Test model quality on held-out data from the largest provided dataset, and check for data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast.models import churn, forecast, segments, tickets
from holdfast.models.evaluation import with_train_test_split
from holdfast.scoring.rules import SIGNALS
from holdfast.scoring.signals import is_live
from holdfast.snapshot import Snapshot
from holdfast.sources.scratch import checkpointed
from tests.support import AS_OF, days_ago, make_df, collect_tuples


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return Snapshot(spark, str(data_dir / "sf0.1"))


@pytest.fixture(scope="module")
def scores(data):
    return checkpointed(data.scores)


def roc_area(predictions, labels):
    num_positives = labels.sum()
    return (
        predictions.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * (~labels).sum())


def test_churn_model_outperforms_rules_without_label_leakage(
    spark, data, scores, tmp_path
):
    result_df = churn.train_churn_model(
        scores, data.outcomes, AS_OF, str(tmp_path / "first")
    )
    predictions = result_df.toPandas().set_index("account_id").sort_index()
    labelled = predictions[predictions.churned.notna()]
    test_set = predictions[predictions.data_split == "test"]
    auc = roc_area(test_set.churn_probability, test_set.churned.astype(bool))
    assert (
        len(predictions) == scores.count()
        and predictions.churn_probability.between(0, 1).all()
    )
    assert 0.15 <= len(test_set) / len(labelled) <= 0.25 and auc >= 0.72
    assert labelled.churn_probability.mean() == pytest.approx(
        labelled.churned.mean(), abs=0.05
    )
    reported_auc = dict(
        collect_tuples(
            spark.read.parquet(str(tmp_path / "first/quality")), "predictor", "roc_area"
        )
    )
    assert (
        reported_auc["learned model"] == pytest.approx(auc, abs=1e-3)
        and auc > reported_auc["rule-based score"]
    )

    flipped_labels_df = result_df.select(
        "account_id",
        (F.col("churned") != (F.col("data_split") == "test")).alias("churned"),
    )
    for rerun_df in (
        churn.train_churn_model(
            scores, flipped_labels_df, AS_OF, str(tmp_path / "second")
        ),
        churn.predict_churn(scores, AS_OF, str(tmp_path / "first")),
    ):
        probabilities = (
            rerun_df.toPandas().set_index("account_id").sort_index().churn_probability
        )
        np.testing.assert_allclose(
            probabilities, predictions.churn_probability, atol=1e-9
        )


@pytest.mark.parametrize("label", [None, True])
def test_churn_model_handles_null_or_single_class_labels(scores, label, tmp_path):
    outcomes_df = scores.select(
        "account_id", F.lit(label).cast("boolean").alias("churned")
    )
    predictions = churn.train_churn_model(
        scores, outcomes_df, AS_OF, str(tmp_path)
    ).toPandas()
    assert predictions.churn_probability.between(0, 1).all()
    assert {
        weight
        for (weight,) in collect_tuples(
            churn.fit_signal_weights(scores, outcomes_df), "weight"
        )
    } == {None}


@pytest.mark.parametrize("separable", [False, True])
def test_signal_weights_converge_to_zero_gradient(data, scores, separable):
    outcomes_df = (
        scores.select("account_id", (F.col("sinal_crm") > 9).alias("churned"))
        if separable
        else data.outcomes
    )
    weights = np.array(
        collect_tuples(churn.fit_signal_weights(scores, outcomes_df), "weight")
    ).ravel()
    samples = (
        scores.join(outcomes_df, "account_id")
        .dropna(subset="churned")
        .select(F.lit(1), *SIGNALS, "churned")
        .toPandas()
    )
    design_matrix = samples.iloc[:, :-1].to_numpy(float)
    labels = samples.churned.to_numpy(float)
    gradient = design_matrix.T @ (
        1 / (1 + np.exp(-design_matrix @ weights)) - labels
    ) + [0, *weights[1:]]
    np.testing.assert_allclose(gradient, 0, atol=1e-6)


def test_split_holds_out_20_percent_and_is_stable_as_table_grows(spark):
    small, large = (
        dict(
            collect_tuples(
                with_train_test_split(
                    spark.range(size).withColumn("label", F.lit(True)), "id", "label"
                ),
                "id",
                "data_split",
            )
        )
        for size in (400, 20_000)
    )
    assert small.items() <= large.items()
    assert all(
        0.15 <= list(splits.values()).count("test") / len(splits) <= 0.25
        for splits in (small, large)
    )


def test_segments_are_compact_and_distances_match_stored_centroids(data, lake):
    centroids_table = lake.table("gold", "means")
    result = (
        segments.cluster_accounts_by_usage(data.events, centroids_table)
        .toPandas()
        .set_index("account_id")
        .sort_index()
    )
    usage = data.events.select("account_id", "feature_module").toPandas()
    profiles = pd.crosstab(
        usage.account_id, usage.feature_module, normalize="index"
    ).loc[result.index]
    centroids = profiles.groupby(result.segment_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    np.testing.assert_allclose(
        result.distance,
        distances[np.arange(len(result)), result.segment_no - 1],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) + 1 == result.segment_no).mean() >= 0.97
    assert (result.distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 2
    for segment, module, share in collect_tuples(
        centroids_table.read(), "segment_no", "feature_module", "mean_share"
    ):
        assert share == pytest.approx(centroids.loc[segment, module])


def test_fewer_distinct_profiles_give_fewer_segments(spark, lake):
    usage = [("a", "x"), ("b", "x"), ("b", "x"), ("c", "y"), ("c", "x"), ("d", None)]
    events_df = make_df(spark, "account_id string, feature_module string", usage)
    a, b, c = collect_tuples(
        segments.cluster_accounts_by_usage(
            events_df, lake.table("gold", "means")
        ).orderBy("account_id")
    )
    assert a[2] == b[2] != c[2] and a[3] == b[3] == c[3] == 0


def test_ticket_classifier_is_accurate_and_case_insensitive(data):
    uppercase_df = data.tickets.select(
        F.concat("ticket_id", F.lit("!")), F.lit(None), F.upper("subject")
    )
    predictions = tickets.predict_categories(
        data.tickets.select("ticket_id", "category", "subject").union(uppercase_df)
    ).toPandas()
    test_set = predictions[predictions.data_split == "test"]
    assert (test_set.category == test_set.predicted_category).mean() >= 0.75
    assert set(predictions.predicted_category) <= set(
        predictions.category[predictions.data_split == "train"]
    )
    assert (
        predictions.groupby(predictions.ticket_id.str.rstrip("!"))
        .predicted_category.nunique()
        .max()
        == 1
    )


def test_tokenizer_keeps_numbers_and_normalizes_sharp_s(spark):
    subjects_df = make_df(
        spark, "subject string", [("Error 500 on 2FA",), ("Straße STRASSE STRAẞE",)]
    )
    tokens_df = subjects_df.select(tickets.tokenize_subject("subject"))
    assert collect_tuples(tokens_df) == [
        (["ERROR", "500", "ON", "2FA"],),
        (["STRASSE"],),
    ]


@pytest.mark.parametrize("category", [None, "Bug"])
def test_subjects_without_tokens_get_the_only_known_category(spark, category):
    rows = [(str(i), category, "#?!") for i in range(9)] + [
        ("new", None, "unseen"),
        ("blank", None, None),
    ]
    predictions_df = tickets.predict_categories(
        make_df(spark, "ticket_id string, category string, subject string", rows)
    )
    assert collect_tuples(predictions_df, "predicted_category") == [(category,)] * 10


def test_forecast_outperforms_prior_month_baseline_without_lookahead(data):
    live_accounts_df = data.accounts.where(is_live())
    result, truncated_result = (
        forecast.forecast_usage(live_accounts_df, events_df, AS_OF)
        .toPandas()
        .set_index("account_id")
        .sort_index()
        for events_df in (
            data.events,
            data.events.where(F.col("event_date") <= days_ago(30)),
        )
    )

    def mean_squared_log_error(prediction):
        return ((np.log1p(prediction) - np.log1p(result.actual_events)) ** 2).mean()

    assert (
        len(result) == live_accounts_df.count()
        and np.isfinite(result.to_numpy()).all()
        and (result >= 0).to_numpy().all()
    )
    assert mean_squared_log_error(
        result.backtest_events
    ) <= 0.9 * mean_squared_log_error(result.prior_events)
    np.testing.assert_allclose(
        truncated_result.backtest_events, result.backtest_events, rtol=1e-9, atol=1e-9
    )
    prior_events_df = data.events.join(
        live_accounts_df, "account_id", "left_semi"
    ).where(F.col("event_date").between(days_ago(59), days_ago(30)))
    assert result.prior_events.sum() == prior_events_df.count()
