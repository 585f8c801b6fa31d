"""CSV export of the overall and per-owner reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.display import report_folder, report_name
from holdfast.operators.joins import union_all
from holdfast.reports.days import ReportStore
from holdfast.reports.rows import manager_lines, owner_lines
from holdfast.reports.summaries import OVERALL, headline, level_totals
from holdfast.scoring.gold import has_risk_level
from holdfast.scoring.rules import HIGH
from holdfast.session import run_concurrently
from holdfast.sources.deliveries import read_csv, write_csv


def export_reports(
    gold: DataFrame, metrics: DataFrame, output: str, as_of: date
) -> DataFrame:
    """Write all reports, replacing any for the same date, and return a manifest with stats read back from the files.

    Each report is a folder whose part files, sorted by name, hold its lines in rank order. Large reports have many
    part files, one per task. ``gold`` and ``metrics`` (from ``compute_report_metrics``) are read several times.
    """
    spark = gold.sparkSession
    store = ReportStore(spark, output, "csv")
    folder = store.new_set(as_of)
    overall_df = manager_lines(gold)
    # The lines keep the partitioning used to number them, so no further shuffle is needed.
    owners_df = owner_lines(gold).withColumn("report", report_folder(F.col("cs_owner")))
    writes = [
        (
            owners_df.sortWithinPartitions("report", "line_no"),
            f"{folder}/owners",
            "report",
        ),
        (overall_df, f"{folder}/{OVERALL}"),
        (headline(metrics), f"{folder}/headline"),
        (level_totals(metrics), f"{folder}/level_totals"),
    ]
    run_concurrently(spark, lambda args: write_csv(*args), writes)

    written_dfs = [
        read_csv(spark, f"{folder}/owners", owners_df.schema),
        read_csv(spark, f"{folder}/{OVERALL}", overall_df.schema).withColumn(
            "report", F.lit(OVERALL)
        ),
    ]
    report_stats = (
        union_all(df.select("report", "risk_rank", "risk_level") for df in written_dfs)
        .groupBy("report")
        .agg(
            F.count("*").alias("row_count"),
            F.min("risk_rank").alias("best_rank"),
            F.max("risk_rank").alias("worst_rank"),
            F.count_if(has_risk_level(HIGH)).alias("n_alto"),
        )
    )
    path_prefix = F.when(F.col("scope") == OVERALL, f"{folder}/").otherwise(
        f"{folder}/owners/report="
    )
    manifest = (
        metrics.select(
            "scope",
            "cs_owner",
            report_name(F.col("cs_owner"), F.lit(as_of)).alias("report_name"),
            report_folder(F.col("cs_owner")).alias("report"),
        )
        .join(report_stats, "report", "left")
        .fillna({"row_count": 0, "n_alto": 0})
        .withColumn("location", F.concat(path_prefix, "report"))
        .drop("report")
    )
    return store.switch_to(folder, as_of, manifest)
