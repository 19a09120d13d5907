"""Rank documents by quality with a model trained on pairwise preferences.

In the Bradley-Terry model each document has a strength, and the probability that one is preferred to
another is the logistic function of the difference. Here the strength is linear in text features, so it is
fitted with logistic loss on feature differences. Strengths are only defined up to a constant offset, so
documents are filtered by their quantile in the corpus.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survey_lake.llm.scratch import Scratch
from survey_lake.llm.texts import (
    NON_WHITESPACE_BYTES,
    Texts,
    WordSpans,
    to_list_array,
    sizes_to_offsets,
    offsets_to_group_ids,
    make_text_udf,
    sum_by_group,
    window_hashes,
)

# Quantiles are exact over quantized strengths, which fall into at most 2 * 64 * 64 + 1 histogram bins (steps).
_STEPS_PER_UNIT, _MAX_STRENGTH = 64, 64

_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    *string.punctuation,
]
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class QualityRanker:
    """Linear model that computes a text's strength as ``(features - centre) @ weights``."""

    centre: np.ndarray | float = 0.0
    weights: np.ndarray | float = 0.0

    def strength(self, text: Column) -> Column:
        """Compute the strength of the full text, treating null as empty."""

        def predict_strength(texts: pa.Array) -> dict[str, object]:
            return {
                "strength": (
                    (extract_text_features(texts) - self.centre) * self.weights
                ).sum(axis=1)
            }

        return make_text_udf(predict_strength, "strength double")(text)["strength"]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text: length, character class ratios, word lengths and repetition rates."""
    texts = Texts.of(texts)
    n_bytes = np.diff(texts.offsets)
    n_classes = len(_CHAR_CLASSES) + 1
    bin_ids = offsets_to_group_ids(texts.offsets) * n_classes + np.frombuffer(
        texts.data.translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    char_ratios = (
        np.bincount(bin_ids, minlength=len(texts) * n_classes).reshape(-1, n_classes)
        / np.maximum(n_bytes, 1)[:, None]
    )

    words = texts.words(NON_WHITESPACE_BYTES)
    hashes = texts.lowered().hashes(words)
    n_remaining = words.room()
    n_words = np.diff(words.offsets)
    lengths = words.ends - words.starts
    word_counts = [
        sum_by_group(lengths <= 3, words.offsets),
        sum_by_group(lengths > 12, words.offsets),
        sum_by_group(
            (hashes == np.roll(hashes, -1)) & (n_remaining > 1), words.offsets
        ),
        _count_repeated_hashes(hashes, words),
        _count_repeated_hashes(window_hashes(hashes, n_remaining, 3), words),
    ]
    ratios = np.column_stack(
        [char_ratios, np.column_stack(word_counts) / np.maximum(n_words, 1)[:, None]]
    )
    mean_word_length = sum_by_group(lengths, words.offsets) / np.maximum(n_words, 1)
    return np.column_stack(
        [
            ratios,
            np.sqrt(ratios),
            np.log1p(n_words),
            1 / (1 + n_words),
            np.log1p(mean_word_length),
        ]
    )


def _count_repeated_hashes(hashes: np.ndarray, words: WordSpans) -> np.ndarray:
    """Count the hashes in each text that duplicate an earlier one."""
    keys = np.sort(
        (offsets_to_group_ids(words.offsets).view(np.uint64) << np.uint64(48))
        | (hashes >> np.uint64(16))
    )
    return sum_by_group(
        np.concatenate([[False], keys[1:] == keys[:-1]])[: len(keys)], words.offsets
    )


def build_preference_pairs(
    labels: DataFrame, max_examples: int = 5000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build (``better``, ``worse``) doc_id pairs from rows of ``doc_id`` and ``quality`` (1 or 0).

    Up to ``max_examples`` documents per class are sampled by hash, and each is paired with the other class
    at least ``pairs_per_doc`` times. Other labels are ignored. The result is empty if either class is missing.
    """

    def sample_doc_ids(quality: int) -> list[int]:
        ids = (
            labels.where((F.col("quality") == quality) & F.col("doc_id").isNotNull())
            .select("doc_id")
            .distinct()
        )
        return [
            row.doc_id
            for row in ids.orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
            .collect()
        ]

    positives = sample_doc_ids(1)
    negatives = sample_doc_ids(0)
    indices = range(
        max(len(positives), len(negatives)) if positives and negatives else 0
    )
    pairs = [
        (positives[i % len(positives)], negatives[(i + shift) % len(negatives)])
        for shift in range(pairs_per_doc)
        for i in indices
    ]
    return labels.sparkSession.createDataFrame(pairs, "better long, worse long")


def fit(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    ridge: float = 1e-3,
) -> QualityRanker:
    """Fit a ranker on up to ``max_pairs`` (``better``, ``worse``) pairs, sampled by hash.

    Pairs that reference a missing document are ignored; if none remain, all texts get the same strength.
    Rows with the same ``doc_id`` are deduplicated by keeping the lexicographically greatest feature vector.
    """
    hash_order = F.xxhash64("better", "worse"), "better", "worse"
    pairs = (
        preferences.select("better", "worse")
        .dropna()
        .orderBy(*hash_order)
        .limit(max_pairs)
        .collect()
    )
    sampled_ids = docs.sparkSession.createDataFrame(
        list({(doc_id,) for pair in pairs for doc_id in pair}), "doc_id long"
    )

    def featurize(texts: pa.Array) -> dict[str, object]:
        features = extract_text_features(texts)
        return {
            "values": to_list_array(
                np.arange(len(texts) + 1) * features.shape[1], features.ravel()
            )
        }

    examples = (
        docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .select(
            "doc_id",
            make_text_udf(featurize, "values array<float>")("text")["values"].alias(
                "values"
            ),
        )
        .groupBy("doc_id")
        .agg(F.max("values").alias("values"))
        .toArrow()
        .sort_by("doc_id")
    )
    id_to_row = {
        doc_id: row for row, doc_id in enumerate(examples["doc_id"].to_pylist())
    }
    pair_rows = np.array(
        [
            [id_to_row[doc_id] for doc_id in pair]
            for pair in pairs
            if all(doc_id in id_to_row for doc_id in pair)
        ]
    )
    if not len(pair_rows):
        return QualityRanker()
    features = (
        examples["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(id_to_row), -1)
        .astype(np.float64)
    )
    # The added constant prevents features with near-zero variance in the sample from getting huge weights.
    scale = features.std(axis=0) + 0.01
    weights = _minimize_pairwise_loss(
        (features[pair_rows[:, 0]] - features[pair_rows[:, 1]]) / scale, ridge
    )
    return QualityRanker(features.mean(axis=0), weights / scale)


def _minimize_pairwise_loss(feature_diffs: np.ndarray, ridge: float) -> np.ndarray:
    """Minimize the mean of ``log(1 + exp(-feature_diffs @ weights))`` plus a ridge penalty with Newton's method."""
    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(50):
        error_prob = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = ridge * weights - feature_diffs.T @ error_prob / len(error_prob)
        hessian = (
            (feature_diffs.T * (error_prob * (1 - error_prob)))
            @ feature_diffs
            / len(error_prob)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step / max(1.0, np.linalg.norm(step))
        if np.abs(step).max() < 1e-7:
            break
    return weights


@dataclass(frozen=True)
class Ranking:
    """A scored corpus: each row's ``doc_id``, ``strength`` and ``step`` (histogram bin), plus the distribution of bins.

    ``steps`` is sorted ascending and ends with a sentinel bin above all rows. ``quantiles`` holds the fraction
    of rows below each bin.
    """

    strengths: DataFrame
    steps: np.ndarray
    quantiles: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, ranker: QualityRanker) -> "Ranking":
        """Score the full text of every row. Null is treated as empty, and duplicate rows are counted separately.

        A very long text is processed by a single task and needs tens of times its size in memory.
        Empty input produces no rows.
        """
        with Scratch(docs.sparkSession, "strengths") as scratch:
            strengths = scratch.result(
                docs.select("doc_id", ranker.strength(F.col("text")).alias("strength"))
            )
        clipped = F.greatest(
            F.least("strength", F.lit(_MAX_STRENGTH)), F.lit(-_MAX_STRENGTH)
        )
        strengths = strengths.withColumn("step", F.floor(clipped * _STEPS_PER_UNIT))
        histogram = strengths.groupBy("step").count().toArrow().sort_by("step")
        steps = histogram["step"].to_numpy()
        cumulative_counts = sizes_to_offsets(histogram["count"].to_numpy())
        return cls(
            strengths,
            np.append(steps, steps[-1] + 1 if len(steps) else 0),
            cumulative_counts / max(cumulative_counts[-1], 1),
        )

    def best_quantile(self, labels: DataFrame) -> float:
        """Return the cutoff quantile that minimizes misclassifications (``quality`` 1 below it or 0 above it).

        Ties are broken by taking the median of the tied strengths. Returns 0 if no document is labeled.
        """
        votes = (
            self.strengths.join(
                labels.select("doc_id", "quality")
                .where("quality IN (0, 1)")
                .distinct(),
                "doc_id",
            )
            .groupBy("step")
            .agg(F.sum(2 * F.col("quality") - 1).alias("vote"))
            .toArrow()
        )
        if not len(votes):
            return 0.0
        votes_by_step = np.zeros(self.steps[-1] - self.steps[0], np.int64)
        votes_by_step[votes["step"].to_numpy() - self.steps[0]] = votes[
            "vote"
        ].to_numpy()
        errors = sizes_to_offsets(votes_by_step)
        best_steps = np.flatnonzero(errors == errors.min()) + self.steps[0]
        return float(
            self.quantiles[
                self.steps.searchsorted(best_steps[(len(best_steps) - 1) // 2])
            ]
        )

    def cut(self, drop_quantile: float, score_at_cut: float = 0.5) -> DataFrame:
        """Apply a cutoff and return each row's ``doc_id``, ``strength``, ``quantile``, ``score`` and ``kept``.

        ``quantile`` is the fraction of rows with a lower strength. ``kept`` is false for the bottom ``drop_quantile``
        of rows, except that all ties at the cutoff are kept. ``score`` is a logistic function of the strength,
        and is at least ``score_at_cut`` if and only if the row is kept.
        """
        if not (0 <= drop_quantile <= 1 and 0 < score_at_cut < 1):
            raise ValueError(
                "the quantile must be from 0 to 1, and the score at the cut between them"
            )
        cutoff_step = int(
            self.steps[self.quantiles.searchsorted(drop_quantile, "right") - 1]
        )
        is_kept = F.col("step") >= cutoff_step
        score = 1 / (
            1
            + F.exp(cutoff_step / _STEPS_PER_UNIT - F.col("strength"))
            * (1 - score_at_cut)
            / score_at_cut
        )
        max_dropped_score = F.lit(math.nextafter(score_at_cut, 0))
        score = F.when(is_kept, F.greatest(score, F.lit(score_at_cut))).otherwise(
            F.least(score, max_dropped_score)
        )
        quantile_lookup = self.strengths.sparkSession.createDataFrame(
            pa.table({"step": self.steps, "quantile": self.quantiles})
        )
        return self.strengths.join(F.broadcast(quantile_lookup), "step").select(
            "doc_id",
            "strength",
            "quantile",
            score.alias("score"),
            is_kept.alias("kept"),
        )


def rank(
    docs: DataFrame,
    ranker: QualityRanker,
    drop_quantile: float | None = None,
    labels: DataFrame | None = None,
    score_at_cut: float = 0.5,
) -> DataFrame:
    """Rank ``docs`` and apply a cutoff, either at ``drop_quantile`` or at the quantile that best fits ``labels``."""
    if (drop_quantile is None) == (labels is None):
        raise ValueError("give either drop_quantile or labels")
    ranking = Ranking.of(docs, ranker)
    return ranking.cut(
        drop_quantile if labels is None else ranking.best_quantile(labels), score_at_cut
    )
