"""Score texts with an n-gram language model smoothed by deleted interpolation.

A token's probability interpolates its maximum-likelihood estimate given the longest context with the mixture for
the next shorter context, down to a uniform distribution over the vocabulary plus one unknown token. The weight of
an estimate depends on its *bucket*, the bit length of its context's count. The weights are fitted by
expectation-maximisation (EM): a split of the training texts is deleted from the counts and predicted from the rest.
The final model uses the counts of all training texts.

:func:`score_documents` trains on a corpus and scores it in a single call. :func:`fit_language_model` saves a model
that can be reused to score other corpora.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.errors import ConfigurationError
from feedgate.llm.corpus import read_corpus_table
from feedgate.llm.ngram_counts import (
    BLOCK_TOKENS,
    DELETED,
    RETAINED,
    UNSEEN,
    Corpus,
    CountedBlock,
    CountedCorpus,
    LookupCorpus,
    StoredCounts,
    CorpusTotals,
)
from feedgate.storage import Storage, join_path
from feedgate.workspace import materialize, new_folder_path, save_table, scratch_tables

ORDER = 3
DELETED_SPLIT_MODULUS = 10
# Additive smoothing constant for the unigram baseline.
BASE_PSEUDOCOUNT = 0.1

_SUMMARY_FILE = "model.json"
_NUM_BUCKETS = 65
_MAX_ITERATIONS = 50
# EM stops when an iteration improves the mean log10 probability of the deleted tokens by less than this.
_TOLERANCE = 1e-4
_SCORES_SCHEMA = "row bigint, doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class ScoredCorpus:
    """Document ``scores``, together with the fitted weights and training statistics.

    ``weights[k, bucket]`` is the interpolation weight of the estimate given a context of ``k`` tokens.
    ``progress`` holds the mean log10 probability of the deleted tokens before each EM iteration.
    """

    scores: DataFrame
    weights: np.ndarray
    progress: list[float]
    train_tokens: int
    vocabulary_size: int


@dataclass(frozen=True)
class LanguageModel:
    """A saved model. Only its ``weights`` (see :class:`ScoredCorpus`) are in memory; the counts remain in tables."""

    counts: StoredCounts
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        storage = Storage(spark, path)
        if not storage.exists(summary_path := join_path(path, _SUMMARY_FILE)):
            raise ConfigurationError(f"{path} holds no language model.")
        summary = json.loads(storage.read_text(summary_path))
        weights = np.array(summary["weights"])
        totals = CorpusTotals(**summary["totals"])
        return cls(
            StoredCounts(
                _get_count_table_paths(path, len(weights)), summary["n_shards"], totals
            ),
            weights,
        )

    def score(
        self, documents: DataFrame, block_tokens: int = BLOCK_TOKENS
    ) -> DataFrame:
        """Score ``documents`` as :func:`score_documents` scores non-training rows, including its edge cases."""
        output_path = new_folder_path(documents.sparkSession, "text-scores")
        with scratch_tables(documents.sparkSession):
            corpus = LookupCorpus(
                _with_roles(documents, F.lit(False)), self.counts, block_tokens
            )
            return save_table(
                _compute_scores(corpus, self.weights).drop("is_training"), output_path
            )


def fit_language_model(
    documents: DataFrame,
    path: str,
    order: int = ORDER,
    is_deleted: Column | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> LanguageModel:
    """Train on all ``documents`` as :func:`score_documents` does, and save the model to a new folder at ``path``.

    The folder is published only once it is complete. Empty input produces a model that scores every text as 0.
    """
    spark = documents.sparkSession
    storage = Storage(documents.sparkSession, path)
    with storage.writing(path, replace=False) as staging_path, scratch_tables(spark):
        corpus, weights, _ = _learn(
            _with_roles(documents, F.lit(True), is_deleted), order, block_tokens
        )
        counts = corpus.store(_get_count_table_paths(staging_path, order))
        summary = {
            "n_shards": counts.n_shards,
            "totals": counts.totals._asdict(),
            "weights": weights.tolist(),
        }
        storage.create_text(join_path(staging_path, _SUMMARY_FILE), json.dumps(summary))
    return LanguageModel.load(spark, path)


def score_documents(
    documents: DataFrame,
    is_training: Column,
    order: int = ORDER,
    is_deleted: Column | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> ScoredCorpus:
    """Train on the rows where ``is_training`` is true, and score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended; n-grams are
    identified by 64-bit hashes. ``is_deleted`` selects the training rows used to fit the weights, by default
    one in ``DELETED_SPLIT_MODULUS`` by a hash of the id.

    The output columns are ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``score`` (the text's log10 probability), per-token ``perplexity``, and ``base_score`` (the log10 probability
    under a unigram model smoothed with ``BASE_PSEUDOCOUNT``). Training texts are scored in-sample, so only
    compare scores among non-training rows.

    A null or empty text has only the end-of-text token. Long texts are processed in chunks with the same result.
    Duplicate rows and rows with a repeated or null id are each counted and returned. Null conditions are treated
    as false, and other columns are ignored. Without training rows, every token is unknown and scores 0; without
    deleted rows, the weights default to 0.5. Empty input returns no rows.
    """
    output_path = new_folder_path(documents.sparkSession, "text-scores")
    with scratch_tables(documents.sparkSession):
        corpus, weights, history = _learn(
            _with_roles(documents, is_training, is_deleted), order, block_tokens
        )
        scores = save_table(_compute_scores(corpus, weights), output_path)
    return ScoredCorpus(
        scores, weights, history, corpus.totals.n_tokens, corpus.totals.n_distinct
    )


def interpolated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under trigram and unigram models trained on a 90% split.

    Rows with a null id are excluded from training and reported as held out.
    """
    is_training = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    scored = score_documents(
        read_corpus_table(spark, data_dir, "documents"), is_training
    )
    return scored.scores.select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(scored.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _get_count_table_paths(path: str, order: int) -> list[str]:
    return [join_path(path, f"counts-{length}") for length in range(1, order + 1)]


def _with_roles(
    documents: DataFrame, is_training: Column, is_deleted: Column | None = None
) -> DataFrame:
    if is_deleted is None:
        is_deleted = F.pmod(F.xxhash64("doc_id"), F.lit(DELETED_SPLIT_MODULUS)) == 0
    role = F.when(
        is_training, F.when(is_deleted, DELETED).otherwise(RETAINED)
    ).otherwise(UNSEEN)
    return documents.select(F.col("doc_id").cast("bigint"), "text", role.alias("role"))


def _learn(
    texts: DataFrame, order: int, block_tokens: int
) -> tuple[CountedCorpus, np.ndarray, list[float]]:
    if order < 1:
        raise ConfigurationError("The order must be at least 1.")
    corpus = CountedCorpus(texts, order, block_tokens)
    uniform_prob = 1 / (corpus.retained_totals.n_distinct + 1)
    return corpus, *_fit_interpolation_weights(
        materialize(_count_deleted_tokens(corpus, order)), uniform_prob, order
    )


def _iter_estimates(block: CountedBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-token buckets (0 for an unseen context) and estimates for each context length, shortest first."""
    for ngram_counts, context_counts in zip(block.counts, block.contexts):
        context_counts = context_counts.astype(np.float64)
        yield np.frexp(context_counts)[1], ngram_counts / np.maximum(context_counts, 1)


def _count_deleted_tokens(corpus: CountedCorpus, order: int) -> DataFrame:
    """Count the deleted tokens for each combination of buckets and estimates."""
    columns = [
        f"{prefix}_{level}"
        for level in range(order)
        for prefix in ("bucket", "estimate")
    ]
    output_schema = ", ".join(
        f"bucket_{level} int, estimate_{level} double" for level in range(order)
    )

    def build_estimates_table(block: CountedBlock) -> pa.Table:
        return pa.table(
            [values for pair in _iter_estimates(block) for values in pair], columns
        )

    return (
        corpus.map_deleted_blocks(build_estimates_table, output_schema)
        .groupBy(*columns)
        .count()
    )


def _fit_interpolation_weights(
    deleted_counts: DataFrame, uniform_prob: float, order: int
) -> tuple[np.ndarray, list[float]]:
    weights = np.full((order, _NUM_BUCKETS), 0.5)
    history = []
    weights[:, 0] = 0
    for _ in range(_MAX_ITERATIONS):
        sums = np.zeros((4, order, _NUM_BUCKETS))
        for level, bucket, *values in _compute_expectations(
            deleted_counts, weights, uniform_prob
        ).collect():
            sums[:, level, bucket] = values
        n_tokens, log_likelihood, n_reached, n_chosen = sums
        if not n_tokens.any():
            break
        history.append(float(log_likelihood.sum() / n_tokens.sum()))
        for level in range(order):
            if len(seen_buckets := np.flatnonzero(n_tokens[level, 1:]) + 1):
                # Add-half smoothing keeps weights away from 0 and 1. Unseen buckets are interpolated.
                new_weights = (n_chosen[level, seen_buckets] + 0.5) / (
                    n_reached[level, seen_buckets] + 1
                )
                weights[level, 1:] = np.interp(
                    np.arange(1, _NUM_BUCKETS), seen_buckets, new_weights
                )
        if len(history) > 1 and history[-1] - history[-2] < _TOLERANCE:
            break
    return weights, history


def _compute_expectations(
    deleted_counts: DataFrame, weights: np.ndarray, uniform_prob: float
) -> DataFrame:
    """Run the E-step, aggregating by level and bucket.

    Returns the token count, the log10 likelihood, and the expected number of tokens that back off to the level
    (``reached``) and that are generated by it (``chosen``).
    """
    levels = range(len(weights))
    df = deleted_counts.withColumn("mixture", F.lit(uniform_prob))
    for level in levels:
        weight = F.expr(
            f"array({', '.join(f'{value!r}D' for value in weights[level].tolist())})[bucket_{level}]"
        )
        weighted_estimate = weight * F.col(f"estimate_{level}")
        mixture = weighted_estimate + (1 - weight) * F.col("mixture")
        df = df.withColumns(
            {f"share_{level}": weighted_estimate / mixture, "mixture": mixture}
        )
    n_reached, level_stats = F.col("count"), []
    for level in reversed(levels):
        posterior = F.col(f"share_{level}")
        sums = {
            "n_tokens": F.col("count"),
            "likelihood": F.col("count") * F.log10("mixture"),
        }
        sums |= {"reached": n_reached, "chosen": n_reached * posterior}
        key_cols = F.lit(level).alias("level"), F.col(f"bucket_{level}").alias("bucket")
        level_stats.append(
            F.struct(
                *key_cols,
                *(
                    F.sum(value).cast("double").alias(name)
                    for name, value in sums.items()
                ),
            )
        )
        n_reached = n_reached * (1 - posterior)
    bucket_stats = df.groupBy(*(f"bucket_{level}" for level in levels)).agg(
        F.array(*level_stats).alias("outcomes")
    )
    return (
        bucket_stats.select(F.inline("outcomes")).groupBy("level", "bucket").sum(*sums)
    )


def _compute_scores(corpus: Corpus, weights: np.ndarray) -> DataFrame:
    n_tokens, _, n_distinct = corpus.totals

    def score_block(block: CountedBlock) -> pa.Table:
        mixture = 1 / (n_distinct + 1)
        for level_weights, (buckets, estimates) in zip(weights, _iter_estimates(block)):
            mixture = mixture + level_weights[buckets] * (estimates - mixture)
        unigram_probs = (block.counts[0] + BASE_PSEUDOCOUNT) / (
            n_tokens + BASE_PSEUDOCOUNT * (n_distinct + 1)
        )
        row_ids, doc_ids, lengths = block.segments.flatten()
        segment_ids = np.repeat(np.arange(len(row_ids)), lengths.to_numpy())
        return pa.table(
            {
                "row": row_ids,
                "doc_id": doc_ids,
                "is_training": np.full(len(row_ids), block.role != UNSEEN),
                "n_tokens": lengths,
                "n_known": np.bincount(
                    segment_ids[block.counts[0] > 0], minlength=len(row_ids)
                ),
                "base_score": np.bincount(
                    segment_ids, np.log10(unigram_probs), len(row_ids)
                ),
                "score": np.bincount(segment_ids, np.log10(mixture), len(row_ids)),
            }
        )

    sums = [
        F.sum(name).alias(name)
        for name in ("n_tokens", "n_known", "base_score", "score")
    ]
    doc_scores = (
        corpus.map_blocks(score_block, _SCORES_SCHEMA)
        .groupBy("row", "doc_id", "is_training")
        .agg(*sums)
        .drop("row")
    )
    return doc_scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
