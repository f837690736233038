"""Grade documents using ordinal regression on hashed text features.

A single weight vector gives each text a latent score ``s``, and ordered thresholds map it to grades through a
logistic link: ``P(grade >= g) = sigmoid(s - threshold[g - 1])``. The expected grade is used for ranking, and a
tail probability for filtering. Feature hashing runs on executors; training uses only the features of a bounded sample.

Most features are relative frequencies, which are diluted in long texts, so word prefixes are added as binary
presence features. There are enough prefixes to overfit any sample, so each is regularized according to how strongly
it is associated with the grade.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.errors import ConfigurationError
from feedgate.llm.arrays import hash_spans, lists, mix, counts_to_offsets, unpack_lists
from feedgate.llm.columns import with_struct_fields
from feedgate.llm.corpus import is_held_out, read_corpus_table
from feedgate.llm.pieces import separator_pattern, iter_chunks
from feedgate.llm.tasks import (
    SLICE_BYTES,
    Columns,
    flat_map_texts,
    cache_per_worker,
    sliced_udf,
)
from feedgate.llm.training import sample_labelled_documents, minimise, sigmoid
from feedgate.llm.words import WHITE_SPACE, Words
from feedgate.workspace import scratch_tables

MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_BYTES = 24 << 20

# Frequency and binned features use the lowest feature IDs; word prefixes use the rest.
_FEATURE_BITS, _SHARE_BITS = 22, 18
_PREFIX_BYTES = (5, 7)
# The G statistic that a prefix may reach by chance alone.
_EVIDENCE_THRESHOLD = 10.0
_L2_PENALTY = 0.3
_MAX_ITERATIONS = 80
_SHARE_BINS = 10

# Map bytes to classes: digit, uppercase, lowercase and non-ASCII. Every other byte is its own class.
_BYTE_CLASS = np.arange(256)
_BYTE_CLASS[48:58], _BYTE_CLASS[65:91], _BYTE_CLASS[97:123], _BYTE_CLASS[128:] = (
    48,
    65,
    97,
    128,
)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``expected_grade`` and ``tail_probabilities``, whose element ``g`` is ``P(grade >= g)``.

        Each row is scored independently, using only its text. Null texts are treated as empty, and long texts
        are processed in chunks without affecting the result. Empty input produces no rows.
        """
        active_features = np.flatnonzero(self.weights)
        thresholds = self.thresholds
        get_weights = cache_per_worker(
            documents.sparkSession,
            lambda sparse: np.bincount(*sparse, 1 << _FEATURE_BITS),
            (active_features, self.weights[active_features]),
        )

        def score_batch(texts: pa.Array) -> Columns:
            text_idx, feature_ids, values = _extract_features(texts)
            latent = np.bincount(
                text_idx, get_weights()[feature_ids] * values, len(texts)
            )
            tail_probs = np.column_stack(
                [np.ones(len(texts)), sigmoid(latent[:, None] - thresholds)]
            )
            offsets = tail_probs.shape[1] * np.arange(len(texts) + 1)
            return {
                "expected_grade": tail_probs[:, 1:].sum(axis=1),
                "tail_probabilities": lists(offsets, tail_probs.ravel()),
            }

        schema = "expected_grade double, tail_probabilities array<double>"
        return with_struct_fields(
            documents, sliced_udf(score_batch, schema, F.col("text"))
        )


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Fit a model on ``ratings`` (doc_id, grade), with grades from 0 (worst) to ``n_grades - 1``.

    Training samples at most ``max_documents`` rated documents and ``max_bytes`` of their text. Null and out-of-range
    grades are ignored, and a document with several ratings uses the highest. Each grade is smoothed with one featureless
    pseudo-rating, so unobserved grades keep a nonzero probability, and with no ratings all grades are equally likely.
    """
    if n_grades < 2:
        raise ConfigurationError("There must be at least two grades.")

    def featurize(batch: pa.RecordBatch) -> Columns:
        text_idx, feature_ids, values = _extract_features(batch["text"])
        offsets = counts_to_offsets(np.bincount(text_idx, minlength=len(batch)))
        columns = {
            "features": lists(offsets, feature_ids),
            "values": lists(offsets, values.astype(np.float32)),
        }
        return {"doc_id": batch["doc_id"], "label": batch["label"]} | columns

    labels = ratings.select("doc_id", F.col("grade").alias("label")).filter(
        F.col("label").isin(*range(n_grades))
    )
    schema = "doc_id bigint, label int, features array<int>, values array<float>"
    with scratch_tables(documents.sparkSession):
        sample = sample_labelled_documents(documents, labels, max_documents, max_bytes)
        rows = flat_map_texts(sample, featurize, schema).toArrow().sort_by("doc_id")
    (feature_ids, offsets), (values, _) = (
        unpack_lists(rows[name].combine_chunks()) for name in ("features", "values")
    )
    grades = np.concatenate([rows["label"].to_numpy(), np.arange(n_grades)])
    return _fit(
        np.repeat(np.arange(len(rows), dtype=np.int32), np.diff(offsets)),
        feature_ids,
        values,
        grades,
        n_grades,
    )


def graded_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether to keep it.

    Rater labels map to three grades: 0 for low quality, 1 for good but toxic, 2 for good and non-toxic.
    ``score`` is ``P(grade >= 1)``, and ``keep`` is true when it is at least 0.5.
    """
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, 2 - F.zeroifnull("toxic")
    )
    model = fit_quality_model(
        documents,
        labels.filter(~is_held_out()).select("doc_id", grade.alias("grade")),
        3,
    )
    tail_probs = F.col("tail_probabilities")
    return model.score(documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        tail_probs[1].alias("score"),
        (tail_probs[1] >= 0.5).alias("keep"),
        "expected_grade",
        tail_probs[2].alias("top_grade_probability"),
    )


def _extract_features(
    texts: pa.Array, chunk_bytes: int = SLICE_BYTES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format (text index, hashed feature ID, value), ordered by text.

    Words and language-independent word shapes use the square root of their relative frequency, and word
    prefixes are binary. Text length and the ratios of distinct words and distinct bigrams are binned.
    """
    n_words = np.zeros(len(texts), np.int64)
    feature_counts = None
    for chunk in iter_chunks(
        texts, b"(?<=" + separator_pattern(WHITE_SPACE) + b")", chunk_bytes
    ):
        words = Words.of(chunk.texts, WHITE_SPACE)
        hashes, text_idx = words.hashes(), np.repeat(
            np.arange(chunk.rows.start, chunk.rows.stop), words.counts
        )
        if not n_words[chunk.rows.start]:
            last_hash = np.zeros(1, np.uint64)
        padded_hashes = np.concatenate([last_hash, hashes])
        prev_hashes = np.where(
            np.diff(text_idx, prepend=chunk.rows.start) == 0, padded_hashes[:-1], 0
        )
        last_hash = padded_hashes[-1:]
        first_byte, last_byte, next_byte = (
            words.raw[positions]
            for positions in (words.starts, words.ends - 1, words.ends)
        )
        shapes = (
            np.minimum((words.ends - words.starts) // 4, 5) * 4
            + (hashes == prev_hashes) * 2
            + (next_byte == ord("\n"))
        )
        shapes = mix(
            (
                shapes << 16 | _BYTE_CLASS[first_byte] << 8 | _BYTE_CLASS[last_byte]
            ).astype(np.uint64)
        )
        feature_groups = (
            _share_feature_ids(hashes),
            _share_feature_ids(shapes),
            _share_feature_ids(mix(prev_hashes) + hashes),
            _prefix_feature_ids(words),
        )
        chunk_counts = [
            np.unique(text_idx << _FEATURE_BITS | feature_ids, return_counts=True)
            for feature_ids in feature_groups
        ]
        feature_counts = (
            list(map(_add_sparse_vectors, feature_counts, chunk_counts))
            if feature_counts
            else chunk_counts
        )
        n_words[chunk.rows] += words.counts

    (word_counts, shape_counts, bigram_counts, (prefix_keys, _)), divisors = (
        feature_counts,
        np.maximum(n_words, 1),
    )
    distinct_counts = (
        np.bincount(keys >> _FEATURE_BITS, minlength=len(texts))
        for keys, _ in (word_counts, bigram_counts)
    )
    bins = [
        np.log2(n_words + 1).astype(np.int64),
        *(_SHARE_BINS * count // divisors for count in distinct_counts),
    ]
    binned_features = [
        _share_feature_ids(mix((namespace << 8 | values).astype(np.uint64)))
        for namespace, values in enumerate(bins, 1 << 32)
    ]

    frequency_keys, counts = map(np.concatenate, zip(word_counts, shape_counts))
    binary_keys = np.concatenate(
        [
            prefix_keys,
            *(
                np.arange(len(texts)) << _FEATURE_BITS | feature_ids
                for feature_ids in binned_features
            ),
        ]
    )
    values = np.concatenate(
        [
            np.sqrt(counts / divisors[frequency_keys >> _FEATURE_BITS]),
            np.ones(len(binary_keys)),
        ]
    )
    keys = np.concatenate([frequency_keys, binary_keys])
    order = np.argsort(keys >> _FEATURE_BITS, kind="stable")
    return (
        keys[order] >> _FEATURE_BITS,
        keys[order] & ((1 << _FEATURE_BITS) - 1),
        values[order],
    )


def _share_feature_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SHARE_BITS)).astype(np.int64)


def _prefix_feature_ids(words: Words) -> np.ndarray:
    prefix_ends = (
        np.minimum(words.ends, words.starts + length) for length in _PREFIX_BYTES
    )
    hashes = np.stack(
        [
            hash_spans(words.folded, words.starts, ends) >> np.uint64(32)
            for ends in prefix_ends
        ]
    ).view(np.int64)
    return (1 << _SHARE_BITS) + (
        hashes * ((1 << _FEATURE_BITS) - (1 << _SHARE_BITS)) >> 32
    )


def _add_sparse_vectors(
    one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(np.concatenate([one[0], other[0]]), return_inverse=True)
    return keys, np.bincount(inverse, np.concatenate([one[1], other[1]]))


def _fit(
    text_idx: np.ndarray,
    feature_ids: np.ndarray,
    values: np.ndarray,
    grades: np.ndarray,
    n_grades: int,
) -> QualityModel:
    """Maximize the penalized likelihood. Scaling a feature's values scales the width of its weight's prior."""
    scales = np.zeros(1 << _FEATURE_BITS)
    scales[feature_ids] = 1
    prefix_ids, g_stats = _compute_g_statistics(
        feature_ids, grades.astype(np.int16)[text_idx]
    )
    scales[prefix_ids] = 1 - _EVIDENCE_THRESHOLD / np.maximum(
        g_stats, _EVIDENCE_THRESHOLD
    )
    active_features = np.flatnonzero(scales)
    is_active = (scales > 0)[feature_ids]
    design_matrix = (
        text_idx[is_active].astype(np.int64),
        np.searchsorted(active_features, feature_ids[is_active]),
        values[is_active] * scales[feature_ids[is_active]],
    )

    cumulative_probs = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    marginal_logits = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [
            np.zeros(len(active_features)),
            marginal_logits[:1],
            np.log(np.diff(marginal_logits)),
        ]
    )
    weights, thresholds, _ = _unpack_params(
        minimise(
            _build_objective(*design_matrix, grades, n_grades),
            initial_params,
            _MAX_ITERATIONS,
        ),
        n_grades,
    )
    scales[active_features] *= weights
    return QualityModel(scales, thresholds)


def _compute_g_statistics(
    feature_ids: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed prefix IDs and the G statistic of each one's grade distribution against that of all prefixes."""
    is_prefix = feature_ids >= 1 << _SHARE_BITS
    feature_ids = feature_ids[is_prefix]
    grades = grades[is_prefix]
    prefix_ids, doc_freqs = np.unique(feature_ids, return_counts=True)
    g_stats = np.zeros(len(prefix_ids))
    for grade in np.unique(grades):
        observed_ids, counts = np.unique(
            feature_ids[grades == grade], return_counts=True
        )
        indices = np.searchsorted(prefix_ids, observed_ids)
        g_stats[indices] += (
            2 * counts * np.log(counts / doc_freqs[indices] / np.mean(grades == grade))
        )
    return prefix_ids, g_stats


def _unpack_params(
    params: np.ndarray, n_grades: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the weights, thresholds and threshold gaps. Gaps are parameterized in log space to keep thresholds ordered."""
    n_weights = len(params) - (n_grades - 1)
    gaps = np.exp(np.minimum(params[n_weights + 1 :], 10))
    return (
        params[:n_weights],
        params[n_weights] + np.concatenate([[0], np.cumsum(gaps)]),
        gaps,
    )


def _build_objective(
    text_idx: np.ndarray,
    feature_ids: np.ndarray,
    values: np.ndarray,
    grades: np.ndarray,
    n_grades: int,
) -> Callable:
    """Return a function that computes the L2-penalized negative log-likelihood of the grades and its gradient."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gaps = _unpack_params(params, n_grades)
        latent = np.bincount(text_idx, weights[feature_ids] * values, len(grades))
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        p_at_least = sigmoid(latent - cutpoints[grades])
        p_above = sigmoid(latent - cutpoints[grades + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        lower_term = p_at_least * (1 - p_at_least) / likelihood
        upper_term = p_above * (1 - p_above) / likelihood
        grad_cutpoints = np.bincount(grades, lower_term, n_grades + 1) - np.bincount(
            grades + 1, upper_term, n_grades + 1
        )
        grad_threshold_params = np.cumsum(grad_cutpoints[1:-1][::-1])[
            ::-1
        ] * np.concatenate([[1], gaps])
        grad_weights = (
            np.bincount(
                feature_ids, (upper_term - lower_term)[text_idx] * values, len(weights)
            )
            + _L2_PENALTY * weights
        )
        return _L2_PENALTY / 2 * (weights @ weights) - np.log(
            likelihood
        ).sum(), np.concatenate([grad_weights, grad_threshold_params])

    return objective
