"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled documents. The weights are fitted on a bounded sample by
follow-the-regularised-leader with L1 and L2 penalties (FTRL-Proximal; McMahan et al., KDD 2013), and probabilities
are calibrated by temperature scaling on a holdout split (Guo et al., ICML 2017). Prediction reads whole texts
and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import find_run_offsets
from holdfast.llm.tasks import map_batches, map_texts, aggregate_counters, text_chunks
from holdfast.llm.text import encode_characters, lower_cased, decode_strings

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
# More distinct labels than this is treated as an input error; the limit bounds the size of the broadcast model.
MAX_LANGUAGES = 512
# Word counts of the excerpts added alongside each sampled document, so that the model also trains on short texts.
EXCERPT_WORDS = (2, 8)
CALIBRATION_INTERVAL = 5
TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL hyperparameters, plus ``sample_size``, which caps the documents used for training and calibration."""

    sample_size: int = 5000
    epochs: int = 2
    learning_rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.02
    l2: float = 0.01


class SparseVectors(NamedTuple):
    """A sparse matrix in CSR format with no empty rows: row ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = [
            np.add.reduceat(column.take(self.features) * self.values, self.bounds[:-1])
            for column in weights.T
        ]
        return np.stack(sums, axis=1).astype(np.float64)


class Example(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    label: int
    held_back: bool


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a column per language, and ``rows`` maps each feature to its row. Unused features share row 0."""

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language, ``lang_pred``, and its calibrated probability, ``score``.

        A text that is null or has no letters gets ``und`` with score 0, as does every text if the model is empty.
        Ties between languages are broken alphabetically.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text,
            lambda texts: broadcast_model.value.classify(texts),
            "struct<lang_pred:string,score:double>",
        )

    def classify(self, texts: pa.Array) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        vectors = tf_idf(texts, self.idf)
        logits = vectors._replace(features=self.rows.take(vectors.features)).times(
            self.weights
        )
        probs = softmax(logits / self.temperature)
        predictions = zip(
            probs.argmax(axis=1).tolist(),
            probs.max(axis=1).tolist(),
            decode_strings(texts),
        )
        return [
            (
                (self.languages[label], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for label, score, text in predictions
        ]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, predicted from ``text`` alone, replacing any columns with those names."""
    prediction = model.predict("text")
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows, unchanged, whose text is in a known language with a probability of at least ``min_score``."""
    prediction = model.predict("text")
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the rows with a non-null ``lang`` and at least one letter in ``text``. The sample is deduplicated."""
    labelled_docs = docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled_docs = labelled_docs.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 32)
    )
    lang_stats = (
        labelled_docs.groupBy("lang")
        .agg(F.count("*"), F.min("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    feature_rows = np.zeros(FEATURES, np.intp)
    if not lang_stats:
        return LanguageModel(
            [],
            np.ones(FEATURES, np.float32),
            feature_rows,
            np.zeros((1, 0), np.float32),
            1.0,
        )
    doc_frequencies = aggregate_counters(
        labelled_docs, lambda texts: ngram_counts(texts).features, FEATURES
    )
    idf = (
        np.log((1 + sum(count for _, count, _ in lang_stats)) / (1 + doc_frequencies))
        + 1
    ).astype(np.float32)

    languages = sorted(lang for lang, _, _ in lang_stats)
    fitted = _fit_model(
        _stratified_sample(labelled_docs, lang_stats, config.sample_size),
        languages,
        idf,
        config,
    )
    active_features = np.frombuffer(fitted.features, np.intp)
    feature_rows[active_features] = np.arange(1, len(active_features) + 1)
    weights = np.frombuffer(fitted.weights, np.float32).reshape(-1, len(languages))
    return LanguageModel(
        languages,
        idf,
        feature_rows,
        np.asfortranarray(np.pad(weights, ((1, 0), (0, 0)))),
        fitted.temperature,
    )


def ngram_counts(texts: pa.Array) -> SparseVectors:
    """Count the hashed n-grams in each text of a chunk, ignoring case. Anything but a letter or mark is a space."""
    codes, offsets = encode_characters(
        texts, lower_cased("LM"), gap=MAX_NGRAM_LENGTH - 1
    )
    base_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    doc_keys = np.repeat(base_keys[:-1], np.diff(offsets))
    keys = np.empty((MAX_NGRAM_LENGTH, len(doc_keys)), np.uint32)
    hashes = np.ones(len(doc_keys), np.uint32)
    for order in range(MAX_NGRAM_LENGTH):
        hashes += codes[order : order + len(doc_keys)]
        hashes *= 0x9E3779B1  # Multiplicative hashing by the golden ratio.
        np.bitwise_or(hashes >> (32 - FEATURE_BITS), doc_keys, out=keys[order])
    keys = keys.ravel()
    keys.sort()
    run_offsets = find_run_offsets(keys)
    unique_keys = keys[run_offsets[:-1]]
    return SparseVectors(
        np.searchsorted(unique_keys, base_keys),
        (unique_keys % FEATURES).astype(np.intp),
        np.diff(run_offsets),
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseVectors:
    """Compute L2-normalised TF-IDF vectors with logarithmic term frequency."""
    offsets, features, counts = ngram_counts(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
    return SparseVectors(offsets, features, values / np.repeat(norms, np.diff(offsets)))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_ftrl(
    examples: Sequence[Example], shape: tuple[int, int], config: TrainingConfig
) -> np.ndarray:
    """Fit a feature-by-class weight matrix with FTRL-Proximal, one example at a time."""

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        curvature = (config.smoothing + sqrt_n) / config.learning_rate + config.l2
        return (z.clip(-config.l1, config.l1) - z) / curvature

    # Per-weight accumulators, named as in the paper: z is the adjusted gradient sum, n the sum of squared gradients.
    z_acc = np.zeros(shape, np.float32)
    sqrt_n_acc = np.zeros(shape, np.float32)
    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for index in rng.permutation(len(examples)):
            features, values, label, _ = examples[index]
            z, sqrt_n = z_acc.take(features, axis=0), sqrt_n_acc.take(features, axis=0)
            weights = compute_weights(z, sqrt_n)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            sqrt_n_acc[features] = new_sqrt_n = np.sqrt(
                sqrt_n * sqrt_n + gradient * gradient
            )
            z_acc[features] = (
                z + gradient - (new_sqrt_n - sqrt_n) / config.learning_rate * weights
            )
    return compute_weights(z_acc, sqrt_n_acc)


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Find the temperature that minimises negative log-likelihood. A weak prior keeps it near 1 on small samples."""

    def loss(temperature: float) -> float:
        probs = softmax(logits / temperature)[np.arange(len(labels)), labels]
        return (
            np.log(temperature) ** 2
            - np.log(np.maximum(probs, np.finfo(float).tiny)).sum()
        )

    return float(min(TEMPERATURES, key=loss))


def _stratified_sample(
    labelled_docs: DataFrame, lang_stats: list[Row], limit: int
) -> DataFrame:
    """Sample at most ``limit`` distinct texts, taking the lowest ``draw`` hashes of each language first.

    Half the sample is allocated equally and half by the square root of each language's count, to cover rare languages.
    """
    total_weight = sum(sqrt(count) for _, count, _ in lang_stats)
    hash_ranges = {
        lang: limit
        * (1 / len(lang_stats) + sqrt(count) / total_weight)
        / 2
        / count
        * 2**32
        for lang, count, _ in lang_stats
    }
    entries = (
        (F.lit(lang), F.lit([float(min_hash), hash_ranges[lang]]))
        for lang, _, min_hash in lang_stats
    )
    lang_range = F.create_map(*chain.from_iterable(entries))[F.col("lang")]
    ranked_docs = labelled_docs.withColumn(
        "place", (F.col("draw") - lang_range[0]) / lang_range[1]
    )
    return (
        ranked_docs.filter(F.col("place") < 1)
        .distinct()
        .orderBy("place", "lang")
        .limit(limit)
    )


def _fit_model(
    sample: DataFrame, languages: list[str], idf: np.ndarray, config: TrainingConfig
) -> Row:
    """Return the active features, their weights and the temperature. FTRL is sequential, so it runs in one task."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = list(_iter_examples(batches, languages, idf))
        is_seen = np.zeros(FEATURES, bool)
        for example in examples:
            is_seen[example.features] = True
        seen_features = np.flatnonzero(is_seen)
        dense_indices = np.cumsum(is_seen) - 1
        for example in examples:
            example.features[:] = dense_indices[example.features]

        train_labels = {example.label for example in examples if not example.held_back}
        train_set = [
            example
            for example in examples
            if not example.held_back or example.label not in train_labels
        ]
        holdout_set = [
            example
            for example in examples
            if example.held_back and example.label in train_labels
        ]
        weights = fit_ftrl(train_set, (len(seen_features), len(languages)), config)
        logits = np.array(
            [example.values @ weights[example.features] for example in holdout_set],
            float,
        )
        temperature = fit_temperature(
            logits.reshape(-1, len(languages)),
            [example.label for example in holdout_set],
        )
        is_active = weights.any(axis=1)
        yield pa.record_batch(
            {
                "features": [seen_features[is_active].tobytes()],
                "weights": [weights[is_active].tobytes()],
                "temperature": [temperature],
            }
        )

    return map_batches(
        sample.coalesce(1), fit, "features binary, weights binary, temperature double"
    ).collect()[0]


def _iter_examples(
    batches: Iterator[pa.RecordBatch], languages: list[str], idf: np.ndarray
) -> Iterator[Example]:
    def extract_excerpt(text: str, text_hash: int, num_words: int) -> str:
        words = text.split()
        start = text_hash % max(1, len(words) - num_words + 1)
        return " ".join(words[start : start + num_words])

    for rows, full_texts in text_chunks(batches):
        text_hashes = rows["draw"].to_pylist()
        labels = list(map(languages.index, rows["lang"].to_pylist()))
        texts_with_hashes = list(zip(decode_strings(full_texts), text_hashes))
        for texts in (
            full_texts,
            *(
                pa.array([extract_excerpt(*row, size) for row in texts_with_hashes])
                for size in EXCERPT_WORDS
            ),
        ):
            offsets, features, values = tf_idf(texts, idf)
            for (start, end), label, text_hash in zip(
                pairwise(offsets), labels, text_hashes
            ):
                is_holdout = text_hash % CALIBRATION_INTERVAL == 0
                yield Example(
                    features[start:end].astype(np.int32),
                    values[start:end],
                    label,
                    is_holdout,
                )
