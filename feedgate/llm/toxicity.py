"""Toxicity classification with multiple-instance learning: train on document labels, score sentences.

A sentence's score is a logistic function of its *cues*: word features, and stem features that match all
inflections. A document is toxic if any of its sentences is, so its score is the noisy-OR of the sentence scores
and a small leak probability for toxicity that no cue explains. Training on document labels therefore attributes
toxicity to individual sentences, and a toxic sentence has the same effect regardless of document length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.arrays import GOLDEN_RATIO_64, find_sorted, hash_spans
from feedgate.llm.columns import temp_column_name, with_struct_fields
from feedgate.llm.corpus import is_held_out, read_corpus_table
from feedgate.llm.pieces import separator_pattern, iter_chunks
from feedgate.llm.tasks import Columns, flat_map_texts, cache_per_worker, sliced_udf
from feedgate.llm.training import sample_labelled_documents, minimise, sigmoid
from feedgate.llm.words import NOT_ALPHANUMERIC, Words
from feedgate.workspace import scratch_tables

MAX_TRAINING_DOCUMENTS = 60_000
MAX_TRAINING_BYTES = 128 << 20

_SENTENCE_ENDS = b".!?\n"
_MAX_SUFFIX_BYTES = 6
_MIN_STEM_BYTES = 4
_SENTENCE_BIAS = -8.0
# The evidence (log-likelihood ratio) at which a cue's L1 penalty is one nat per unit of weight.
_EVIDENCE_SCALE = 8.0
_MAX_ITERATIONS = 300
_BITMAP_BITS = 22
_SCORES_SCHEMA = (
    "score double, offending array<struct<start: int, end: int, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted cue hashes, their weights, and the leak (the score of a document with no cues)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def score(self, documents: DataFrame, sentence_threshold: float = 0.3) -> DataFrame:
        """Add ``score`` (0 to 1) and ``offending``, the spans of sentences scoring at least ``sentence_threshold``.

        Sentences end at ``.``, ``!``, ``?`` and newlines. Spans run from the first word to the last, as end-exclusive
        code point offsets. Each row is scored independently from its text alone. Null or empty text scores ``leak``.
        Long texts are processed in sentence-aligned chunks of about 1 MB. Empty input produces empty output.
        """
        get_matcher = cache_per_worker(documents.sparkSession, _CueMatcher, self.cues)
        weights = self.weights
        leak = self.leak

        def score_texts(texts: pa.Array) -> Columns:
            hazard = np.zeros(len(texts))
            offending = [[] for _ in range(len(texts))]
            for first_row, char_offset, words in _iter_word_chunks(texts):
                first_words, last_words, instance_idx, cue_idx = (
                    get_matcher().sentences(words)
                )
                logits = _SENTENCE_BIAS + np.bincount(
                    instance_idx, weights[cue_idx], len(first_words)
                )
                text_idx = words.text_of(first_words)
                scores = sigmoid(logits)
                for i in np.unique(text_idx[scores >= sentence_threshold]):
                    is_offending = (text_idx == i) & (scores >= sentence_threshold)
                    spans = words.code_point_spans(
                        i,
                        words.starts[first_words[is_offending]],
                        words.ends[last_words[is_offending]],
                    )
                    scored_spans = zip(spans, scores[is_offending].tolist())
                    offending[first_row + i] += [
                        (char_offset + start, char_offset + end, score)
                        for (start, end), score in scored_spans
                    ]
                hazard += np.bincount(
                    first_row + text_idx, np.logaddexp(0, logits), len(texts)
                )
            return {"score": 1 - (1 - leak) * np.exp(-hazard), "offending": offending}

        return with_struct_fields(
            documents, sliced_udf(score_texts, _SCORES_SCHEMA, F.col("text"))
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out documents that score at least ``threshold``, preserving the input columns."""
        original_col = temp_column_name("document")
        scored_df = self.score(
            documents.select(F.struct("*").alias(original_col), "text")
        )
        return scored_df.filter(F.col("score") < threshold).select(f"{original_col}.*")


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Fit a model on ``labels`` (doc_id, toxic), using at most ``max_documents`` documents and ``max_bytes`` of text.

    Spark counts the sample's words and stems by label, and those associated with the toxic class become cues.
    Only cue occurrences are collected for fitting. A text has fewer features than bytes, so ``max_bytes`` bounds
    both cues and occurrences; there is no other limit. Labels other than 0 and 1 are ignored, and a document with
    both is treated as toxic. Without toxic examples there are no cues, and every text scores below 0.5.
    """
    spark = documents.sparkSession
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).filter(
        "label IN (0, 1)"
    )
    with scratch_tables(spark):
        sample_df = sample_labelled_documents(
            documents, labels, max_documents, max_bytes
        )
        n_toxic, n_documents = sample_df.agg(
            F.count_if(F.col("label") == 1), F.count("*")
        ).first()
        cues = _select_cues(sample_df, (n_toxic + 1) / (n_documents + 2))
        get_matcher = cache_per_worker(spark, _CueMatcher, cues["cue"])

        def find_occurrences(batch: pa.RecordBatch) -> Columns:
            matches = []
            for first_row, char_offset, words in _iter_word_chunks(batch["text"]):
                first_words, _, instance_idx, cue_idx = get_matcher().sentences(words)
                text_idx = words.text_of(first_words[instance_idx])
                matches.append(
                    [
                        first_row + text_idx,
                        char_offset + first_words[instance_idx] - words.first[text_idx],
                        cue_idx,
                    ]
                )
            row_idx, sentence_ids, cue_idx = np.hstack(matches)
            return {name: batch[name].take(row_idx) for name in ("doc_id", "label")} | {
                "sentence": sentence_ids,
                "cue": cue_idx,
            }

        occurrences = flat_map_texts(
            sample_df,
            find_occurrences,
            "doc_id bigint, label int, sentence int, cue int",
        ).toArrow()
    occurrences = occurrences.sort_by(
        [(name, "ascending") for name in ("doc_id", "sentence", "cue")]
    )
    return _fit_noisy_or(
        cues,
        *(column.to_numpy() for column in occurrences.columns),
        n_toxic,
        n_documents,
    )


def fit_on_training_labels(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a model on the labels in ``data_dir``, excluding the held-out set."""
    return fit_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and offending sentence spans."""
    documents = read_corpus_table(spark, data_dir, "documents")
    spans = F.transform(
        "offending",
        lambda sentence: F.concat_ws(":", sentence["start"], sentence["end"]),
    )
    return (
        fit_on_training_labels(spark, documents, data_dir)
        .score(documents)
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            "score",
            (F.col("score") >= 0.5).cast("int").alias("predicted"),
            F.array_join(spans, ",").alias("offending_spans"),
        )
    )


def _iter_word_chunks(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Yield (first row index, code point offset in that row, words) for each sentence-aligned chunk."""
    char_offset = 0
    for chunk in iter_chunks(texts, separator_pattern(_SENTENCE_ENDS)):
        yield chunk.rows.start, char_offset, Words.of(chunk.texts, NOT_ALPHANUMERIC)
        char_offset = (
            0 if chunk.is_last else char_offset + pc.utf8_length(chunk.texts)[0].as_py()
        )


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each feature: whole words, and stems formed by stripping a short suffix."""
    word_idx = [np.arange(len(words.starts))]
    hashes = [words.hashes()]
    for suffix_len in range(1, _MAX_SUFFIX_BYTES + 1):
        word_idx.append(
            np.flatnonzero(words.ends - words.starts >= _MIN_STEM_BYTES + suffix_len)
        )
        hashes.append(
            hash_spans(
                words.folded,
                words.starts[word_idx[-1]],
                words.ends[word_idx[-1]] - suffix_len,
            )
            + GOLDEN_RATIO_64
        )
    return np.concatenate(word_idx), np.concatenate(hashes).view(np.int64)


class _CueMatcher:
    def __init__(self, cues: np.ndarray):
        self._cues = cues
        self._bitmap = np.zeros(1 << _BITMAP_BITS, bool)
        self._bitmap[cues & (len(self._bitmap) - 1)] = True

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and cue index of each cue occurrence."""
        word_idx, hashes = _extract_features(words)
        candidates = np.flatnonzero(self._bitmap[hashes & (len(self._bitmap) - 1)])
        cue_idx = find_sorted(self._cues, hashes[candidates])
        return word_idx[candidates][cue_idx >= 0], cue_idx[cue_idx >= 0]

    def sentences(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return the first and last word indices of sentences with cues, and the distinct (sentence, cue) index pairs."""
        word_idx, cue_idx = self.find(words)
        terminators = np.flatnonzero(
            np.isin(words.raw, list(_SENTENCE_ENDS), kind="table")
        )
        boundaries = np.concatenate([[0], np.searchsorted(words.starts, terminators)])
        sentence_idx, cue_idx = np.unique(
            [np.searchsorted(boundaries, word_idx, side="right") - 1, cue_idx], axis=1
        )
        matched_sentences, instance_idx = np.unique(sentence_idx, return_inverse=True)
        return (
            boundaries[matched_sentences],
            boundaries[matched_sentences + 1] - 1,
            instance_idx,
            cue_idx,
        )


def _compute_document_frequencies(
    sample_df: DataFrame, vocabulary: np.ndarray | None = None
) -> DataFrame:
    """Count the documents containing each feature, optionally restricted to the sorted hashes in ``vocabulary``."""
    get_matcher = (
        None
        if vocabulary is None
        else cache_per_worker(sample_df.sparkSession, _CueMatcher, vocabulary)
    )
    get_vocabulary = (
        None
        if vocabulary is None
        else cache_per_worker(sample_df.sparkSession, np.asarray, vocabulary)
    )

    def count_features(batch: pa.RecordBatch) -> Columns:
        doc_features = []
        for _, _, words in _iter_word_chunks(batch["text"]):
            if get_matcher:
                (word_idx, feature_idx), features = (
                    get_matcher().find(words),
                    get_vocabulary(),
                )
            else:
                word_idx, hashes = _extract_features(words)
                features, feature_idx = np.unique(hashes, return_inverse=True)
            pairs, _ = np.unique(
                feature_idx * len(batch) + words.text_of(word_idx), return_counts=True
            )
            doc_features.append(features[pairs // len(batch)])
        feature_hashes, doc_counts = np.unique(
            np.concatenate(doc_features), return_counts=True
        )
        # A multi-chunk text is the only row in its slice, so capping at the slice length counts it once.
        return {"cue": feature_hashes, "n": np.minimum(doc_counts, len(batch))}

    return (
        flat_map_texts(sample_df, count_features, "cue bigint, n bigint")
        .groupBy("cue")
        .agg(F.sum("n").alias("n"))
    )


def _select_cues(sample_df: DataFrame, base_rate: float) -> dict[str, np.ndarray]:
    """Select features associated with toxicity, sorted by hash, with their toxic rate and log-likelihood ratio."""
    candidates = (
        _compute_document_frequencies(sample_df.filter("label = 1"))
        .filter("n > 1")
        .toArrow()
        .sort_by("cue")
    )
    hashes = candidates["cue"].to_numpy()
    toxic_counts = candidates["n"].to_numpy()
    clean_frequencies = _compute_document_frequencies(
        sample_df.filter("label = 0"), hashes
    ).toArrow()
    clean_counts = np.zeros(len(hashes))
    clean_counts[np.searchsorted(hashes, clean_frequencies["cue"].to_numpy())] = (
        clean_frequencies["n"].to_numpy()
    )

    toxic_rate = toxic_counts / (toxic_counts + clean_counts)
    evidence = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        np.maximum(1 - toxic_rate, 1e-9) / (1 - base_rate)
    )
    is_selected = toxic_rate >= base_rate + (1 - base_rate) / 3
    return {
        "cue": hashes[is_selected],
        "share": (toxic_counts / (toxic_counts + clean_counts + 1))[is_selected],
        "evidence": evidence[is_selected],
    }


def _fit_noisy_or(
    cues: dict[str, np.ndarray],
    doc_ids: np.ndarray,
    labels: np.ndarray,
    sentence_ids: np.ndarray,
    cue_idx: np.ndarray,
    n_toxic: int,
    n_documents: int,
) -> ToxicityModel:
    """Maximise the noisy-OR likelihood of the labels, given the sorted cue occurrences.

    Weights are parameterized as squares to keep them non-negative, and regularized with an adaptive lasso: a cue
    with little evidence, or one that is redundant with other cues, shrinks to zero and is dropped.
    """
    _, bag_starts, bag_idx = np.unique(doc_ids, return_index=True, return_inverse=True)
    _, instance_starts, instance_idx = np.unique(
        bag_idx << 32 | sentence_ids, return_index=True, return_inverse=True
    )
    bag_idx, is_toxic = bag_idx[instance_starts], labels[bag_starts] == 1
    # Documents without cues are pooled into a final bag. A 25% toxic prior keeps the leak away from 0 and 1.
    toxic_counts = np.append(is_toxic, n_toxic - is_toxic.sum() + 0.5)
    clean_counts = np.append(~is_toxic, n_documents - n_toxic - (~is_toxic).sum() + 1.5)
    penalty = (_EVIDENCE_SCALE / cues["evidence"]) ** 2

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights, leak_logit = params[:-1], params[-1]
        logits = _SENTENCE_BIAS + np.bincount(
            instance_idx, (sqrt_weights**2)[cue_idx], len(bag_idx)
        )
        hazard = np.bincount(
            bag_idx, np.logaddexp(0, logits), len(toxic_counts)
        ) + np.logaddexp(0, leak_logit)
        score = np.maximum(-np.expm1(-hazard), 1e-12)
        hazard_grad = clean_counts - toxic_counts * (1 - score) / score
        weight_grad = (
            np.bincount(
                cue_idx,
                (hazard_grad[bag_idx] * sigmoid(logits))[instance_idx],
                len(sqrt_weights),
            )
            + penalty
        )
        loss = (
            clean_counts @ hazard
            - toxic_counts @ np.log(score)
            + penalty @ sqrt_weights**2
        )
        return loss, np.append(
            2 * sqrt_weights * weight_grad, hazard_grad.sum() * sigmoid(leak_logit)
        )

    initial_params = np.append(
        np.sqrt(np.log(cues["share"] / (1 - cues["share"])) - _SENTENCE_BIAS), -3.0
    )
    params = minimise(objective, initial_params, _MAX_ITERATIONS)
    weights = params[:-1] ** 2
    return ToxicityModel(
        cues["cue"][weights > 0.1], weights[weights > 0.1], float(sigmoid(params[-1]))
    )
