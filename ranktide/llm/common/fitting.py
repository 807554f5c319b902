"""Model fitting utilities: label joins, bounded training samples and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import uniform
from ranktide.llm.common.documents import text_or_empty

# Broadcasting this many labels takes about 70 MB per executor, which is cheap compared with shuffling all texts.
MAX_BROADCAST_LABELS = 1_000_000

_SAMPLE_SEED = 17
_REMEMBERED_STEPS = 12


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(doc_id, label, text)`` for the documents labelled 0 or 1 in ``labels``, a ``(doc_id, label)`` table.

    Null ids, other label values and ids with conflicting labels are ignored. The labels are broadcast
    unless there are more than ``MAX_BROADCAST_LABELS``.
    """
    valid_labels = _consistent_labels(labels)
    if valid_labels.count() <= MAX_BROADCAST_LABELS:
        valid_labels = F.broadcast(valid_labels)
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        valid_labels, "doc_id"
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows of ``labelled_texts`` by id hash, one per id. Only sampled texts are shuffled."""
    matched_labels = _consistent_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(hashed_sample(matched_labels, F.col("doc_id"), size))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def _consistent_labels(labels: DataFrame) -> DataFrame:
    labels_by_doc = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
    )
    label_ranges = labels_by_doc.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def hashed_sample(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``key`` hashes, so the sample is reproducible on any cluster."""
    sample_score = uniform(_SAMPLE_SEED, key)
    # Prefilter with a loose threshold, or every task would send ``size`` rows to the task that applies the limit.
    candidates = rows.filter(sample_score * rows.count() < 2 * size + 100)
    return candidates.orderBy(sample_score, key).limit(size)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    tolerance: float = 1e-8,
) -> np.ndarray:
    """Find a local minimum of a smooth, lower-bounded function using L-BFGS (Nocedal, 1980).

    ``objective`` returns the loss and its gradient. There is no iteration limit: the search runs until
    a step's relative improvement is within ``tolerance``.
    """
    params = start
    history = deque(maxlen=_REMEMBERED_STEPS)
    loss, gradient = objective(params)
    while gradient.any():
        direction = _quasi_newton_direction(gradient, history)
        if not np.isfinite(loss + direction @ gradient):
            raise FloatingPointError("The fit has diverged")
        next_loss, next_gradient = objective(params + direction)
        while not next_loss <= loss + 1e-4 * (direction @ gradient):
            direction /= 2
            next_loss, next_gradient = objective(params + direction)
        if loss - next_loss <= tolerance * max(1.0, abs(loss)):
            return params + direction
        if direction @ (gradient_delta := next_gradient - gradient) > 0:
            history.append((direction, gradient_delta))
        else:
            history.clear()
        params = params + direction
        loss = next_loss
        gradient = next_gradient
    return params


def _quasi_newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
