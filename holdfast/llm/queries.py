"""Corpus operators with their production parameters, run on Parquet tables at ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import (
    chat,
    decontamination,
    embedding_dedup,
    jaccard_join,
    language,
    packing,
    sharding,
    token_counts,
    toxicity,
    url_filter,
)
from holdfast.schemas import TEXT
from holdfast.sources.literal import literal_table
from holdfast.sources.scratch import new_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"
SHARDS = 32
URL_RULES = (
    {"verdict": url_filter.BLOCK, "host": "net", "path": "/"},
    {"verdict": url_filter.ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": url_filter.BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": url_filter.ALLOW, "host": "org", "path": "/fr/"},
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``num_folds`` equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces of at most 4096 tokens, each with its token ids and their checksum."""
    pieces = packing.tokenize_and_split(
        docs,
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
        by_word=True,
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences, returning one row per piece with its token ids and position."""
    return packing.pack_pieces(document_pieces(docs, tokenizer_dir))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece within cost-balanced training sequences."""
    return packing.pack_pieces(
        document_pieces(read_table(spark, folder, "documents"), tokenizer_dir).drop(
            "ids"
        )
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding 25% of documents out of training to measure accuracy."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold(2, 4))
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.9 over three-word shingles."""
    config = jaccard_join.SimilarityConfig(width=3, threshold=0.9)
    clusters = jaccard_join.jaccard_clusters(
        read_table(spark, folder, "documents"), config
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document, for token budgets and source mixes."""
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(
        tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return token_counts.count_tokens(
        read_table(spark, folder, "documents"), vocabulary
    ).select("doc_id", "n_tokens")


def chat_examples(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Render each conversation from every participant's perspective, as text and as token ids with a loss mask."""
    examples = chat.render_speaker_perspectives(
        read_table(spark, folder, "conversations")
    )
    return chat.with_token_masks(
        examples, tokenizer_path(CHAT_VOCABULARY, tokenizer_dir)
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents to stable shards in the shared folder and return each stored document's shard assignment."""
    docs = read_table(spark, folder, "documents")
    sharded_docs = sharding.write_shards(
        docs, new_folder(spark, "shards"), sharding.shard_names(SHARDS)
    )
    return sharded_docs.select(
        "doc_id", "slot", "shard", F.octet_length("text").alias("n_bytes")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Pages that match no rule are allowed."""
    rules = literal_table(
        spark, URL_RULES, dict.fromkeys(("host", "path", "verdict"), TEXT)
    )
    verdicts = url_filter.apply_url_rules(read_table(spark, folder, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity threshold of 0.9 and select one representative per cluster."""
    return embedding_dedup.cluster_embeddings(read_table(spark, folder, "embeddings"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with up to 20% of its words edited."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.contamination_report(docs, benchmark)
