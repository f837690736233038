"""Shared training utilities for the text classifiers: bounded sampling of labelled documents and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.workspace import materialize

_LBFGS_HISTORY_SIZE = 10


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic pseudo-random sample (doc_id, text, label) of the documents in ``labels`` (doc_id, label).

    The sample has at most ``max_documents`` rows and ``max_bytes`` of text, and includes every labelled document
    if they all fit. Texts larger than ``max_bytes`` are always excluded. Null ids and labels are ignored. Rows are
    deduplicated by id, keeping the maximum label and one of the texts.
    """
    labels_df = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts_df = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes_df = (
        texts_df.groupBy("doc_id")
        .agg(F.max(F.octet_length("text")).alias("size"))
        .filter(F.col("size") <= max_bytes)
    )
    candidates = (
        sizes_df.join(labels_df, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        .toArrow()
    )
    selected_df = documents.sparkSession.createDataFrame(
        candidates.filter(np.cumsum(candidates["size"].to_numpy()) <= max_bytes)
    )
    sample_df = (
        texts_df.join(F.broadcast(selected_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    return materialize(sample_df)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Find a local minimum using L-BFGS with backtracking line search. ``objective`` returns (loss, gradient)."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            next_loss, next_gradient = objective(params + step_size * direction)
            if next_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        if not loss - next_loss > 1e-9 * abs(loss):
            break
        step = step_size * direction
        grad_delta = next_gradient - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append((step @ gradient) / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    gradient = gradient * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        gradient = (
            gradient + (alpha - (grad_delta @ gradient) / (step @ grad_delta)) * step
        )
    return gradient
