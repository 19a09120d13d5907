"""Language identification for texts that may mix languages.

Each language is modelled as a distribution over hashed byte n-grams. A text is split into segments of a few
words, each assumed to be monolingual, and expectation-maximisation (EM) estimates the mixture weights of the
languages. Among the top-k language sets for each k, the one with the highest penalised likelihood
is selected (based on Lui, Lau and Baldwin, "Automatic detection and language identification of
multilingual documents", 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_lake.llm.scratch import Scratch
from survey_lake.llm.texts import (
    Texts,
    to_list_array,
    sizes_to_offsets,
    offsets_to_group_ids,
    make_text_udf,
    pieces,
    positions_within_groups,
)

UNDETERMINED = "und"
# The model is broadcast. It takes eight bytes for each bucket that a language uses, so at most 2 MB per language.
MAX_MODEL_BYTES = 256 << 20

_ORDERS, _BUCKET_BITS = (2, 4), 18
_SEGMENT_BYTES = 24
# A task flushes its partial counts once it has buffered this many languages.
_LANGUAGES_PER_TASK = 32
# EM has converged for a text once no mixture weight changes by more than this.
_TOLERANCE = 1e-4
# Adjacent n-grams overlap, so treating them as independent would overstate the evidence.
_SOFTMAX_TEMPERATURE = 4.0
_LETTER_TABLE = bytes(
    value if value >= 0x80 or chr(value).isalpha() else 0x20 for value in range(256)
)
_RESULT_SCHEMA = (
    "lang string, score double, mixture array<struct<lang string, share double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A sparse n-gram model. ``offsets`` delimits the ``buckets`` that each language uses.

    A bucket has the same baseline likelihood in all languages that do not use it. ``gains`` holds the
    log-likelihood ratio over that baseline for a language that does, which is sufficient to compare languages.
    """

    languages: list[str]
    offsets: np.ndarray
    buckets: np.ndarray
    gains: np.ndarray

    def tables(self) -> Iterator[np.ndarray]:
        """Yield a dense lookup table of gains by bucket for each language."""
        for start, end in zip(self.offsets, self.offsets[1:]):
            table = np.zeros(1 << _BUCKET_BITS, np.float32)
            table[self.buckets[start:end]] = self.gains[start:end]
            yield table


def train_language_model(
    labelled_df: DataFrame, max_model_bytes: int = MAX_MODEL_BYTES
) -> LanguageModel:
    """Train a model by counting the n-grams of ``text`` per ``lang``. Rows where either is null are ignored.

    Duplicate rows are all counted. Any number of languages is supported, but a label whose texts have no
    n-grams is dropped, and without usable rows the model has no languages. If the model would exceed
    ``max_model_bytes``, an error is raised before it is collected to the driver.
    """
    labelled_df = labelled_df.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", _pad_text(F.col("text"))
    )
    counts = labelled_df.mapInArrow(
        _count_ngrams, "lang string, bucket int, n long"
    ).groupBy("lang", "bucket")
    with Scratch(labelled_df.sparkSession, "languages") as scratch:
        counts = scratch.table(counts.agg(F.sum("n").cast("float").alias("n")))
        if (model_bytes := 8 * counts.count()) > max_model_bytes:
            raise ValueError(
                f"the model would take {model_bytes} bytes, and max_model_bytes is {max_model_bytes}"
            )
        bucket_counts = F.sort_array(F.collect_list(F.struct("bucket", "n"))).alias(
            "used"
        )
        counts_by_lang = (
            counts.groupBy("lang").agg(bucket_counts).toArrow().sort_by("lang")
        )

    offsets = sizes_to_offsets(pc.list_value_length(counts_by_lang["used"]).to_numpy())
    buckets, n = (
        field.to_numpy()
        for field in counts_by_lang["used"].combine_chunks().flatten().flatten()
    )
    probs = n / np.repeat(np.add.reduceat(n, offsets[:-1]), np.diff(offsets))
    # Smooth towards the unweighted mean of the languages to avoid bias towards those with more or less data.
    mean_probs = np.bincount(buckets, probs, 1 << _BUCKET_BITS).astype(
        np.float32
    ) / max(len(counts_by_lang), 1)
    gains = np.log1p(0.98 * probs / (0.02 * mean_probs + 1e-7)[buckets])
    return LanguageModel(counts_by_lang["lang"].to_pylist(), offsets, buckets, gains)


def identify_language(
    spark: SparkSession, model: LanguageModel, text: Column, penalty: float = 2.0
) -> Column:
    """Return a struct of the text's primary ``lang``, its ``score``, and the ``mixture`` of languages and shares.

    The score is the primary language's share times the confidence that this portion is in that language.
    A mixture can have any number of languages, but each additional one must improve the log-likelihood by
    ``penalty`` times the log of the segment count. Ties go to the language that sorts first. The result is ``und``
    with score 0 and an empty mixture if the text is null or has no letters, or if the model has no languages.
    A very long text is classified in full by a single task.
    """
    model_bc = spark.sparkContext.broadcast(vars(model))

    def infer(texts: pa.Array) -> dict[str, object]:
        local_model = LanguageModel(**model_bc.value)
        labels = pa.array([*local_model.languages, UNDETERMINED])
        is_classifiable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        ) & bool(local_model.languages)
        weights = np.zeros((len(labels), len(texts)))
        score = np.zeros(len(texts))
        weights[-1] = ~is_classifiable
        if is_classifiable.any():
            log_likelihoods, offsets = _segment_log_likelihoods(
                local_model, texts.filter(is_classifiable)
            )
            weights[:-1, is_classifiable], score[is_classifiable] = (
                _select_best_mixture(log_likelihoods, offsets, penalty)
            )
        text_indices, lang_indices = np.nonzero(weights[:-1].T)
        order = np.lexsort((-weights[lang_indices, text_indices], text_indices))
        mixture_fields = [
            labels.take(lang_indices[order]),
            pa.array(weights[lang_indices, text_indices][order]),
        ]
        mixture_sizes = np.bincount(text_indices, minlength=len(texts))
        mixture = to_list_array(
            sizes_to_offsets(mixture_sizes),
            pa.StructArray.from_arrays(mixture_fields, ["lang", "share"]),
        )
        return {
            "lang": labels.take(weights.argmax(axis=0)),
            "score": score,
            "mixture": mixture,
        }

    return make_text_udf(infer, _RESULT_SCHEMA)(_pad_text(text))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows whose ``text`` has an identified language scoring at least ``min_score``.

    A model with no languages cannot classify texts, so it only filters out those with no letters.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored_df = docs.select(
        F.struct("*").alias("row"),
        identify_language(docs.sparkSession, model, F.col("text")).alias("found"),
    )
    return scored_df.where(
        (F.size("found.mixture") > 0) & (F.col("found.score") >= min_score)
    ).select("row.*")


def _pad_text(text: Column) -> Column:
    """Pad the text with spaces so that no n-gram crosses into an adjacent text."""
    return F.concat(
        F.lit(" "), F.make_valid_utf8(F.coalesce(text, F.lit(""))), F.lit("    ")
    ).alias("text")


def _hash_ngrams(padded_texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return, per order, the buckets of n-grams that start in or just before a word, plus per-text offsets."""
    texts = Texts.of(pc.utf8_lower(padded_texts))
    four_grams = (
        Texts(texts.data.translate(_LETTER_TABLE) + b" ", texts.offsets)
        .numbers(4)[:-1]
        .copy()
    )
    positions = np.flatnonzero((four_grams & 0xFFFF) != 0x2020)
    four_grams = four_grams[positions]
    ngrams_by_order = [
        four_grams & np.uint32((1 << 8 * order) - 1) for order in _ORDERS
    ]
    buckets = [
        ((ngrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)).astype(np.intp)
        for ngrams in ngrams_by_order
    ]
    return buckets, np.searchsorted(positions, texts.offsets)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts ``n`` per ``lang`` and ``bucket`` from batches of labels and padded texts."""
    counts_by_lang: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            lang, counts = counts_by_lang.popitem()
            used_buckets = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(used_buckets)),
                    "bucket": used_buckets,
                    "n": counts[used_buckets],
                }
            )

    for labels, texts in (batch.columns for batch in batches):
        for lang in labels.unique().to_pylist():
            if lang not in counts_by_lang:
                if len(counts_by_lang) == _LANGUAGES_PER_TASK:
                    yield from flush()
                counts_by_lang[lang] = np.zeros(1 << _BUCKET_BITS, np.int64)
            lang_texts = texts.filter(pc.equal(labels, lang))
            for row_slice in pieces(lang_texts):
                for buckets in _hash_ngrams(lang_texts[row_slice])[0]:
                    np.add.at(counts_by_lang[lang], buckets, 1)
    yield from flush()


def _segment_log_likelihoods(
    model: LanguageModel, padded_texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's log-likelihood per language, relative to its best language, plus per-text offsets."""
    buckets_by_order, offsets = _hash_ngrams(padded_texts)
    lengths = np.diff(offsets)
    n_segments = -(-lengths // _SEGMENT_BYTES)
    text_indices = np.repeat(np.arange(len(lengths)), n_segments)
    starts = (
        offsets[text_indices]
        + positions_within_groups(n_segments)
        * lengths[text_indices]
        // n_segments[text_indices]
    )
    log_likelihoods = np.stack(
        [
            np.add.reduceat(
                sum(table.take(buckets) for buckets in buckets_by_order), starts
            )
            for table in model.tables()
        ]
    )
    return (
        log_likelihoods - log_likelihoods.max(axis=0)
    ) / _SOFTMAX_TEMPERATURE, sizes_to_offsets(n_segments)


def _select_best_mixture(
    log_likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's language mixture by penalised likelihood, and return its weights and score."""
    likelihoods = np.exp(np.maximum(log_likelihoods, -40))
    n_segments = np.diff(offsets)
    full_weights, upper_bound = _fit_mixture_weights(
        likelihoods, n_segments, np.ones((len(log_likelihoods), len(n_segments)), bool)
    )
    rank = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    best_weights = full_weights
    best_fit = np.full(len(n_segments), -np.inf)
    lang_penalty = penalty * np.log(n_segments + 1)
    for n_langs in range(1, len(log_likelihoods) + 1):
        # No subset fits better than all languages together, so this bound prunes larger sets early for most texts.
        can_improve = upper_bound - n_langs * lang_penalty > best_fit
        if not can_improve.any():
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, n_segments), axis=1
        )
        weights, fit = _fit_mixture_weights(
            active_likelihoods, n_segments[can_improve], rank[:, can_improve] < n_langs
        )
        fit -= n_langs * lang_penalty[can_improve]
        best_weights[:, can_improve] = np.where(
            fit > best_fit[can_improve], weights, best_weights[:, can_improve]
        )
        best_fit[can_improve] = np.maximum(fit, best_fit[can_improve])

    primary_lang = best_weights.argmax(axis=0)
    text_indices = offsets_to_group_ids(offsets)
    joint = likelihoods * best_weights[:, text_indices]
    primary_posterior = joint[
        primary_lang[text_indices], np.arange(len(text_indices))
    ] / joint.sum(axis=0)
    logits = np.add.reduceat(
        log_likelihoods * primary_posterior, offsets[:-1], axis=1
    ).astype(np.float64)
    odds = np.exp(logits - logits.max(axis=0))
    confidence = odds[primary_lang, np.arange(len(primary_lang))] / odds.sum(axis=0)
    return best_weights, np.clip(best_weights.max(axis=0) * confidence, 0, 1)


def _fit_mixture_weights(
    likelihoods: np.ndarray, n_segments: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's ``allowed`` languages, and return the mixture weights and their log-likelihood."""

    def sum_per_text(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, sizes_to_offsets(sizes)[:-1], axis=-1)

    weights = allowed / allowed.sum(axis=0)
    active_texts = np.arange(len(n_segments))
    active_likelihoods = likelihoods
    while len(active_texts):
        sizes = n_segments[active_texts]
        joint = active_likelihoods * np.repeat(weights[:, active_texts], sizes, axis=1)
        new_weights = sum_per_text(joint / joint.sum(axis=0), sizes) / sizes
        unconverged = (
            np.abs(new_weights - weights[:, active_texts]).max(axis=0) > _TOLERANCE
        )
        weights[:, active_texts] = new_weights
        active_texts = active_texts[unconverged]
        active_likelihoods = active_likelihoods.compress(
            np.repeat(unconverged, sizes), axis=1
        )
    mixture_likelihoods = (likelihoods * np.repeat(weights, n_segments, axis=1)).sum(
        axis=0
    )
    return weights, sum_per_text(np.log(mixture_likelihoods), n_segments)
