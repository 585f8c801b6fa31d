"""Account segmentation by product module usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup
from holdfast.operators.ranking import with_running_totals
from holdfast.schemas import TEXT, build_schema
from holdfast.session import run_concurrently
from holdfast.sources.scratch import ScratchSpace, checkpointed
from holdfast.sources.table import VersionedTable

KMEANS_RESTARTS = 3


def cluster_accounts_by_usage(
    events: DataFrame, centroid_table: VersionedTable, num_segments: int = 5
) -> DataFrame:
    """Run k-means on per-module event shares and return each account's segment and distance to its centroid.

    The centroids (mean shares per segment) are written to ``centroid_table``.
    """
    per_module = checkpointed(
        events.dropna(subset="feature_module")
        .groupBy("account_id", "feature_module")
        .count()
    )
    totals = per_module.groupBy("account_id").agg(F.sum("count").alias("events"))
    shares = lookup(per_module, totals, "account_id").withColumn(
        "share", F.col("count") / F.col("events")
    )
    assignments = _assign_segments(shares, num_segments)
    segmented_shares = lookup(shares, assignments, "account_id")

    share_sums = segmented_shares.groupBy("segment_no", "feature_module").agg(
        F.sum("share").alias("share")
    )
    segment_sizes = assignments.groupBy("segment_no").agg(
        F.count("*").alias("accounts")
    )
    centroids = centroid_table.replace(
        lookup(share_sums, segment_sizes, "segment_no").select(
            "segment_no",
            "feature_module",
            "accounts",
            (F.col("share") / F.col("accounts")).alias("mean_share"),
        )
    )
    # An account only has rows for the modules it uses. Each unused module adds its squared mean to the squared
    # distance. Their total is the centroid's squared norm minus the squared means of the used modules.
    mean = F.col("mean_share")
    squared_norms = centroids.groupBy("segment_no").agg(
        F.sum(mean * mean).alias("all_squares")
    )
    per_account = (
        lookup(segmented_shares, centroids, ["segment_no", "feature_module"])
        .groupBy("account_id", "events", "segment_no")
        .agg(
            F.sum(F.pow(F.col("share") - mean, 2)).alias("used"),
            F.sum(mean * mean).alias("used_squares"),
        )
    )
    unused_squares = F.col("all_squares") - F.col("used_squares")
    distance = F.sqrt(
        F.col("used") + F.when(unused_squares > 1e-15, unused_squares).otherwise(0.0)
    )
    distance_terms = lookup(per_account, squared_norms, "segment_no")
    return distance_terms.select(
        "account_id", "events", "segment_no", distance.alias("distance")
    )


def _assign_segments(shares: DataFrame, num_segments: int) -> DataFrame:
    """Return ``(account_id, segment_no)`` from the best of several k-means runs on sparse usage vectors."""
    spark = shares.sparkSession
    modules = with_running_totals(
        shares.select("feature_module").distinct(),
        ["feature_module"],
        {"place": F.lit(1)},
    )
    num_features = modules.count()
    if not num_features:
        return shares.select("account_id", F.lit(1).alias("segment_no"))
    entries = F.sort_array(
        F.collect_list(
            F.struct((F.col("place") - 1).cast("int").alias("index"), "share")
        )
    )
    sparse_vector = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(num_features).alias("size"),
        entries["index"].alias("indices"),
        entries["share"].alias("values"),
    )
    with ScratchSpace(spark) as scratch:
        # The struct matches the Parquet layout of a sparse vector, so it can be read back as one without a Python UDF.
        features_df = scratch.keep(
            lookup(shares, modules, "feature_module")
            .groupBy("account_id")
            .agg(sparse_vector.alias("features")),
            build_schema({"account_id": TEXT, "features": VectorUDT()}),
        )

        def fit(seed: int) -> KMeansModel:
            return KMeans(k=num_segments, seed=seed, initSteps=4, maxIter=50).fit(
                features_df
            )

        def score_model(model: KMeansModel) -> tuple[int, float]:
            return (
                sum(size > 0 for size in model.summary.clusterSizes),
                -model.summary.trainingCost,
            )

        best_model = max(
            run_concurrently(spark, fit, range(KMEANS_RESTARTS)), key=score_model
        )
        segment_no = (F.col("prediction") + 1).alias("segment_no")
        return checkpointed(
            best_model.transform(features_df).select("account_id", segment_no)
        )
