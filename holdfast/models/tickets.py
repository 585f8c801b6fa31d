"""Ticket classification from subject text."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.models.evaluation import TRAIN, in_split, with_train_test_split
from holdfast.operators.joins import repartition_across_cores
from holdfast.sources.scratch import checkpointed

# Tokens are hashed into this many features. Most are unused, so the per-feature smoothing is kept small.
FEATURES, SMOOTHING = 1 << 18, 0.01


def tokenize_subject(subject: str) -> Column:
    """Split the full subject into distinct uppercase words and numbers, treating ``ß`` and ``SS`` as equal."""
    uppercased = F.replace(F.upper(subject), F.lit("ẞ"), F.lit("SS"))
    return F.array_distinct(
        F.regexp_extract_all(uppercased, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def predict_categories(tickets: DataFrame) -> DataFrame:
    """Classify every silver ticket that has a subject using naive Bayes, which trains in a single aggregation."""
    with_subject = repartition_across_cores(
        tickets.select("ticket_id", "category", "subject").dropna(subset="subject"),
        "ticket_id",
    )
    tokenized = checkpointed(
        with_subject.select(
            "ticket_id", "category", tokenize_subject("subject").alias("words")
        )
    )
    examples = with_train_test_split(tokenized, "ticket_id", "category")
    train_df = examples.filter(in_split(TRAIN))
    if train_df.isEmpty():
        predictions = examples.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )
    else:
        indexer = StringIndexer(inputCol="category", outputCol="label").fit(train_df)
        hashing_tf = HashingTF(
            inputCol="words", outputCol="features", numFeatures=FEATURES
        )
        model = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=SMOOTHING)]).fit(
            indexer.transform(train_df)
        )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        )
        predictions = label_decoder.transform(model.transform(examples))
    return predictions.select(
        "ticket_id", "category", "data_split", "predicted_category"
    )
