"""Detect toxic passages as maximal-scoring segments of token log-odds, and compute calibrated document scores.

* Each word is scored by its log-odds of coming from a toxic rather than a clean document, under a Dirichlet prior
  (Monroe et al., Political Analysis 2008). A word with too little evidence falls back to its stem, and then to a
  slightly negative background score.
* One linear scan finds all maximal-scoring segments (Ruzzo and Tompa, ISMB 1999), so a short toxic passage in a long
  text is not averaged away.
* A clean text of ``n`` words is expected to have ``K * n * exp(-lambda * S)`` segments that score ``S`` or more
  (Karlin and Altschul, PNAS 1990). This gives each segment a p-value, and logistic regression converts the evidence
  from significant segments into a probability. Both are fitted on out-of-fold scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import exp, expm1, log, log1p, tanh
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import offsets_to_segment_ids, find_run_offsets
from holdfast.llm.tasks import map_batches, map_texts, text_chunks
from holdfast.llm.text import Words, lower_cased, shingle_hashes, split_words
from holdfast.sources.scratch import ScratchSpace

STEM_LETTERS = 6
# Bit width of the hashed word and stem ids. Feature hashing bounds the lexicon size without dropping any words.
TERM_BITS = 24
FOLDS = 5
CHUNKS_PER_SUM = 32
ASSESSMENT_SCHEMA = "struct<score:double,passages:array<struct<start:long,end:long,log_odds:double,p_value:double>>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the toxicity model.

    ``sample_size`` caps the number of labelled training rows, which also bounds all collected and broadcast data.
    ``prior`` is the Dirichlet weight of a term, split in proportion to class size. A term is added to the lexicon if
    its log-odds reach ``min_log_odds`` and it passes a G-test corrected for the number of terms tested. A segment is
    a toxic passage if its p-value is at most ``significance``.
    """

    sample_size: int = 250_000
    prior: float = 1.0
    min_log_odds: float = 1.0
    significance: float = 0.01


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class Lexicon(NamedTuple):
    """Toxic terms with their log-odds, and the background log-odds for all other words."""

    terms: np.ndarray
    log_odds: np.ndarray
    background: float

    def segments(self, words: Words) -> Iterator[list[Segment]]:
        """Yield the maximal-scoring segments of each text as character ranges."""
        lexicon_terms = pa.array(self.terms)
        term_indices = pc.coalesce(
            *(pc.index_in(terms, lexicon_terms) for terms in _extract_terms(words))
        )
        hits = np.flatnonzero(term_indices.is_valid())
        scores = self.log_odds[term_indices.drop_null().to_numpy()]
        for word_offset, (hit_start, hit_end) in zip(
            words.bounds, pairwise(np.searchsorted(hits, words.bounds))
        ):
            scored_positions = zip(
                (hits[hit_start:hit_end] - word_offset).tolist(),
                scores[hit_start:hit_end].tolist(),
            )
            starts, lengths = words.starts[word_offset:], words.lengths[word_offset:]
            yield [
                Segment(
                    int(starts[start]), int(starts[end - 1] + lengths[end - 1]), score
                )
                for start, end, score in maximal_segments(
                    scored_positions, self.background
                )
            ]


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity classifier.

    ``log_rate`` is log(K) and ``decay`` is lambda. ``bias`` and ``slope`` are the logistic calibration coefficients.
    """

    lexicon: Lexicon
    log_rate: float
    decay: float
    significance: float
    bias: float = 0.0
    slope: float = 0.0

    def assess(self, text_col: Column | str) -> Column:
        """Return a struct of the toxicity probability (``score``) and significant ``passages`` as character ranges.

        A text that is null or has no words gets no passages and the minimum score. The same applies to every text if
        the model was trained without labels or on a single class.
        """
        model_bc = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text_col,
            lambda texts: list(model_bc.value.assessments(texts)),
            ASSESSMENT_SCHEMA,
        )

    def assessments(self, texts: pa.Array) -> Iterator[tuple[float, list[tuple]]]:
        words = _tokenize(texts)
        for num_words, segments in zip(
            np.diff(words.bounds).tolist(), self.lexicon.segments(words)
        ):
            logit = self.bias + self.slope * self.evidence(
                [segment.score for segment in segments], num_words
            )
            candidates = (
                (*segment, exp(-self.surprise(segment.score, num_words)))
                for segment in segments
            )
            yield (1 + tanh(logit / 2)) / 2, [
                passage for passage in candidates if passage[-1] <= self.significance
            ]

    def surprise(self, score: float, num_words: int) -> float:
        """Return the negative log p-value of a segment score.

        The p-value is the Gumbel tail probability that a clean text of this length has a segment scoring as high.
        """
        log_expected = self.log_rate + log(num_words) - self.decay * score
        return (
            -log_expected
            if log_expected < -30
            else -log(-expm1(-exp(min(log_expected, 30))))
        )

    def evidence(self, scores: list[float], num_words: int) -> float:
        """Sum the top segment's surprisal and the others' excess over the significance threshold, on a log scale."""
        *others, best = sorted(self.surprise(score, num_words) for score in scores) or [
            0.0
        ]
        return log1p(
            best
            + sum(max(0.0, surprisal + log(self.significance)) for surprisal in others)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` and ``passages`` columns, computed for each row from ``text`` only."""
    assessment = model.assess("text")
    return docs.withColumns({name: assessment[name] for name in ("score", "passages")})


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, with their columns unchanged."""
    return docs.filter(model.assess("text")["score"] < threshold)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the ``(doc_id, text)`` documents that have a ``(doc_id, toxic)`` label of 0 or 1.

    Documents with conflicting labels are treated as toxic. Exact duplicates and most near-duplicates count once, so
    that a frequently repeated text does not mark all its words as toxic. Documents without words are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sampled_labels = (
        labels.filter(F.col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.sample_size)
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        deduped_labels = scratch.keep(
            docs.join(F.broadcast(sampled_labels), "doc_id")
            .select(
                "doc_id",
                "toxic",
                map_texts("text", _min_hashes, "long").alias("family"),
            )
            .groupBy("family", "toxic")
            .agg(F.min("doc_id").alias("doc_id"))
            .select("doc_id", "toxic", F.pmod("family", F.lit(FOLDS)).alias("fold"))
        )
        labelled_docs = docs.join(F.broadcast(deduped_labels), "doc_id")
        *fold_lexicons, lexicon = _build_lexicons(
            scratch.keep(_term_weights(labelled_docs)), config
        )
        held_out_scores = (
            _held_out_segments(labelled_docs, fold_lexicons).toArrow().sort_by("doc_id")
        )

    targets, word_counts, scores = (
        held_out_scores[name].to_pylist() for name in ("toxic", "words", "scores")
    )
    clean_idx = [i for i, label in enumerate(targets) if not label]
    tail_params = fit_tail(
        np.array([s for i in clean_idx for s in scores[i]]),
        sum(word_counts[i] for i in clean_idx),
    )
    model = ToxicityModel(lexicon, *tail_params, config.significance)
    bias, slope = fit_logistic(
        np.array(list(map(model.evidence, scores, word_counts))),
        np.array(targets, bool),
    )
    # Cap the bias so that a text with no evidence is classified as clean, regardless of class imbalance.
    return replace(model, bias=min(bias, -1.0), slope=max(slope, 0.0))


def maximal_segments(
    scored_positions: Iterable[tuple[int, float]], background: float
) -> list[Segment]:
    """Find all maximal-scoring segments in a sparse score sequence.

    ``scored_positions`` holds ``(position, positive score)`` pairs, and all other positions score ``background``.
    Each candidate points to the nearest earlier one that starts at a lower cumulative score, keeping the scan linear.
    """
    candidates, positive_sum = [], 0.0
    for index, (position, score) in enumerate(scored_positions):
        start, low = position, positive_sum + (position - index) * background
        high, predecessor = low + score, len(candidates) - 1
        positive_sum += score
        while predecessor >= 0:
            prev_start, _, prev_low, prev_high, prev_predecessor = candidates[
                predecessor
            ]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del candidates[predecessor:]
            predecessor = prev_predecessor
        candidates.append((start, position + 1, low, high, predecessor))
    return [Segment(start, end, high - low) for start, end, low, high, _ in candidates]


def fit_tail(scores: np.ndarray, num_words: int) -> tuple[float, float]:
    """Estimate log(K) and lambda from the above-median segment scores in ``num_words`` words of clean text.

    One pseudo-observation shrinks lambda toward 1, its theoretical value for log-odds scores.
    """
    threshold = float(np.median(scores)) if len(scores) else 0.0
    excess = np.sort(scores[scores > threshold]) - threshold
    decay = float((len(excess) + 1) / (excess.sum() + 1))
    return log((len(excess) + 1) / (num_words + 1)) + decay * threshold, decay


def fit_logistic(evidence: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit bias and slope with Newton's method. A small ridge penalty keeps them finite for separable classes."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    ridge = 0.01
    weights = np.zeros(2)
    for _ in range(50):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + ridge * np.eye(2)
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + ridge * weights
        )
    return float(weights[0]), float(weights[1])


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, lower_cased("LMN"))


def _extract_terms(words: Words) -> list[np.ndarray]:
    """Return the hashed term ids of the full words and of their stems."""
    return [
        (words.hashes(prefix_length) >> (64 - TERM_BITS)).view(np.int64)
        for prefix_length in (None, STEM_LETTERS)
    ]


def _min_hashes(texts: pa.Array) -> list[int]:
    """Return the MinHash of each text's shingles, which near-duplicates are likely to share."""
    words = _tokenize(texts)
    hashes, offsets = shingle_hashes(words.hashes(), words.bounds, 4)
    return [
        int(hashes[start:end].min()) >> 1 if start < end else 0
        for start, end in pairwise(offsets)
    ]


def _term_weights(labelled_docs: DataFrame) -> DataFrame:
    """Aggregate each term's ``clean`` and ``toxic`` weights into arrays indexed by fold.

    Weights use sublinear term frequency: ``n`` occurrences in one text contribute ``1 + log(n)``.
    """
    group_keys = ["term", "slot"]

    def sum_weights(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by(group_keys, use_threads=False)
            .aggregate([("weight", "sum")])
        )
        return totals.select([*group_keys, "weight_sum"]).to_batches()

    def compute_partial_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for rows, texts in text_chunks(batches):
            words = _tokenize(texts)
            word_keys, stem_keys = (
                offsets_to_segment_ids(words.bounds) << TERM_BITS | terms
                for terms in _extract_terms(words)
            )
            occurrences = np.sort(
                np.append(word_keys, stem_keys[words.lengths > STEM_LETTERS])
            )
            run_offsets = find_run_offsets(occurrences)
            row_indices, terms = np.divmod(
                occurrences[run_offsets[:-1]], 1 << TERM_BITS
            )
            slots = rows["toxic"].to_numpy() * FOLDS + rows["fold"].to_numpy()
            # Use fixed-point weights (thousandths) so that sums do not depend on aggregation order.
            weights = (1000 * (1 + np.log(np.diff(run_offsets)))).astype(np.int64)
            pending.append(
                pa.table({"term": terms, "slot": slots[row_indices], "weight": weights})
            )
            if len(pending) == CHUNKS_PER_SUM:
                yield from sum_weights(pending)
                pending = []
        yield from sum_weights(pending) if pending else ()

    def sum_by_fold(label: int) -> Column:
        conditions = (F.col("slot") == label * FOLDS + fold for fold in range(FOLDS))
        return F.array(
            *(
                F.sum(F.when(condition, F.col("weight_sum")).otherwise(0)) / 1000
                for condition in conditions
            )
        )

    partial_weights = map_batches(
        labelled_docs, compute_partial_weights, "term long, slot long, weight_sum long"
    )
    return partial_weights.groupBy("term").agg(
        sum_by_fold(0).alias("clean"), sum_by_fold(1).alias("toxic")
    )


def _build_lexicons(weights: DataFrame, config: TrainingConfig) -> list[Lexicon]:
    """Build one lexicon with each fold held out, followed by one trained on all folds."""

    def sum_other_folds(fold: int, col_name: str) -> Column:
        return sum(F.col(col_name)[other] for other in range(FOLDS) if other != fold)

    fold_weights = [
        (sum_other_folds(fold, "toxic"), sum_other_folds(fold, "clean"))
        for fold in range(FOLDS + 1)
    ]
    num_terms, *totals = weights.agg(
        F.count("*"), *(F.array(*map(F.sum, cols)) for cols in fold_weights)
    ).first()

    def build_entry(
        toxic: Column,
        clean: Column,
        total_toxic: float | None,
        total_clean: float | None,
    ) -> Column:
        if not (total_toxic and total_clean):
            return F.lit(None).cast("array<double>")
        toxic_share = total_toxic / (total_toxic + total_clean)
        log_odds = F.log(
            (toxic / toxic_share + config.prior)
            / (clean / (1 - toxic_share) + config.prior)
        )
        deviance = sum(
            F.when(
                observed > 0,
                observed * F.log(observed / (expected_share * (toxic + clean))),
            ).otherwise(0)
            for observed, expected_share in (
                (toxic, toxic_share),
                (clean, 1 - toxic_share),
            )
        )
        is_significant = (log_odds >= config.min_log_odds) & (
            deviance >= log(num_terms)
        )
        return F.when(
            is_significant,
            F.array("term", log_odds, toxic / total_toxic, clean / total_clean),
        )

    entries = F.array(
        *(build_entry(*cols, *total) for cols, total in zip(fold_weights, totals))
    )
    selected = weights.select(F.posexplode(entries)).dropna().toArrow()
    folds = selected["pos"].to_numpy()
    term_stats = pc.list_flatten(selected["col"]).to_numpy().reshape(-1, 4)
    lexicons = []
    for fold in range(FOLDS + 1):
        terms, log_odds, toxic_freqs, clean_freqs = np.unique(
            term_stats[folds == fold], axis=0
        ).T
        background = log(max(1 - toxic_freqs.sum(), 1e-3) / (1 - clean_freqs.sum()))
        lexicons.append(Lexicon(terms.astype(np.int64), log_odds, background))
    return lexicons


def _held_out_segments(
    labelled_docs: DataFrame, fold_lexicons: list[Lexicon]
) -> DataFrame:
    lexicons_bc = labelled_docs.sparkSession.sparkContext.broadcast(fold_lexicons)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(lexicons_bc.value):
                for rows, texts in text_chunks(
                    [batch.filter(pc.equal(batch["fold"], fold))]
                ):
                    words = _tokenize(texts)
                    scores = [
                        [segment.score for segment in segments]
                        for segments in lexicon.segments(words)
                    ]
                    doc_stats = rows.select(["doc_id", "toxic"]).append_column(
                        "words", pa.array(np.diff(words.bounds))
                    )
                    yield doc_stats.append_column(
                        "scores", pa.array(scores, pa.list_(pa.float64()))
                    )

    scored_docs = map_batches(
        labelled_docs,
        score_batches,
        "doc_id long, toxic int, words long, scores array<double>",
    )
    return scored_docs.filter(F.col("words") > 0).dropDuplicates(["doc_id"])
