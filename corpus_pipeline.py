"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory of Parquet tables (``documents``,
``labels`` and ``benchmark``). Its output is materialized in shared storage and read back by the next stage, so losing
an executor does not recompute earlier stages. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import decontamination, jaccard_join, language, toxicity
from holdfast.llm.queries import read_table, training_pieces
from holdfast.sources.scratch import ScratchSpace, new_folder, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have a probability below 0.5 for every language in ``lang``.

    If no document has a ``lang`` label, there are no known languages and the result is empty.
    """
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with a toxicity probability above 0.5. Keep null and empty texts, and all texts if no labels exist."""
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Texts without words never match and are kept. Duplicate ids are deduplicated, and null ids are dropped.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts containing a benchmark item with up to 20% of its words edited. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document pieces with their ids and positions in the packed sequences. Null text counts as empty."""
    return training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Only the final output is retained in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(
            final_stage(spark, docs, sf_dir), new_folder(spark, final_name)
        )
