"""Quality classifier: an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Spark computes per-class document
frequencies over all labelled documents, and each binary feature is scaled by its log-count ratio. A linear model
with hinge loss is then fitted to a bounded sample by dual coordinate descent (Hsieh et al., 2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.llm.common.batches import (
    apply_to_texts,
    from_list_array,
    distinct_lists,
    offsets_to_parent_indices,
    slices,
)
from ranktide.llm.common.documents import text_or_empty
from ranktide.llm.common.fitting import (
    labelled_sample,
    labelled_texts,
    minimize,
    sigmoid,
)
from ranktide.llm.common.ngrams import (
    combine_hashes,
    hash_strings,
    ngram_hashes,
    split_words,
)
from ranktide.plans.scratch import keep
from ranktide.plans.shipping import ship_package

FEATURE_BITS = 18
WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3)

# A word shape collapses each run of uppercase letters, other letters or digits to one character, e.g. "Aa," or "0.0%".
_SHAPE_CLASSES = {r"\p{Lu}+": "A", r"[\p{Ll}\p{Lo}]+": "a", r"\pN+": "0"}
_CALIBRATION_FOLDS = 3


def ngram_features(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed n-grams of each full text. Shape tokens also encode consecutive word repeats."""
    words = split_words(texts)
    shapes = words.vocabulary
    for pattern, symbol in _SHAPE_CLASSES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    word_tokens = hash_strings(pc.utf8_lower(words.vocabulary))[words.indices]
    distinct_shapes = shapes.dictionary_encode()
    shape_hashes = hash_strings(distinct_shapes.dictionary)[
        distinct_shapes.indices.to_numpy()
    ]
    shape_tokens = combine_hashes(
        shape_hashes[words.indices], _repeat_levels(words.indices, words.offsets)
    )
    ngrams = [ngram_hashes(word_tokens, words.offsets, n) for n in WORD_NGRAMS]
    ngrams += [ngram_hashes(shape_tokens, words.offsets, n) for n in SHAPE_NGRAMS]
    doc_indices = np.concatenate(
        [offsets_to_parent_indices(offsets) for offsets, _ in ngrams]
    )
    features = np.concatenate([hashes for _, hashes in ngrams]) % np.uint64(
        2**FEATURE_BITS
    )
    return distinct_lists(doc_indices, features, len(texts))


def _repeat_levels(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return floor(log2(k)) for each word, where k is its 1-based position in a run of identical words."""
    is_run_start = np.append(np.diff(word_ids, prepend=-1) != 0, True)
    is_run_start[offsets] = True
    positions = np.arange(len(word_ids))
    return np.log2(
        1 + positions - np.maximum.accumulate(positions * is_run_start[:-1])
    ).astype(np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights, plus Platt scaling parameters that map margins to probabilities."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        offsets, features = from_list_array(ngram_features(texts))
        terms = _scale_features(offsets, features, self.ratios) * self.weights[features]
        return pa.array(
            sigmoid(
                self.slope
                * np.bincount(offsets_to_parent_indices(offsets), terms, len(texts))
                + self.intercept
            )
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, scoring each text independently and without truncation.

    Null or empty texts score ``sigmoid(intercept)``. Null and duplicate ids are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    score = apply_to_texts(
        docs.sparkSession, model.probabilities, "double", text_or_empty()
    )
    return docs.select("doc_id", score.alias("score"))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    cost: float = 3.0,
    smoothing: float = 20.0,
) -> QualityModel:
    """Train the classifier on ``labels``, a ``(doc_id, label)`` table; see ``labelled_texts`` for which rows are used.

    Log-count ratios use all labelled documents; the SVM is fitted on at most ``max_examples`` of them. ``cost``
    weights the hinge loss against the L2 penalty. ``smoothing`` is a pseudocount added to every feature, split in
    proportion to class size. With fewer than two classes, every text gets the smoothed prior of label 1.
    """
    ratios = _log_count_ratios(labelled_texts(docs, labels), smoothing)
    features = apply_to_texts(
        docs.sparkSession, ngram_features, "array<int>", F.col("text")
    )
    materialized = keep(
        labelled_sample(docs, labels, max_examples).select(
            "doc_id", "label", features.alias("features")
        )
    )
    sample = materialized.frame.toArrow().sort_by("doc_id")
    materialized.release()
    return fit_quality_model(
        sample["features"].combine_chunks(), sample["label"].to_numpy(), ratios, cost
    )


def _log_count_ratios(labelled_df: DataFrame, smoothing: float) -> np.ndarray:
    """Compute the smoothed log-count ratio of each feature.

    At most one row per feature and class is collected to the driver. An extra trailing feature holds each class's
    document count.
    """
    ship_package(labelled_df.sparkSession)
    cells_per_class = 2**FEATURE_BITS + 1

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * cells_per_class, np.int64)
        for batch in batches:
            for rows in slices(batch["text"]):
                offsets, features = from_list_array(ngram_features(batch["text"][rows]))
                class_offsets = cells_per_class * batch["label"][rows].to_numpy()
                cells = np.concatenate(
                    [
                        class_offsets[offsets_to_parent_indices(offsets)] + features,
                        class_offsets + cells_per_class - 1,
                    ]
                )
                counts += np.bincount(cells, minlength=len(counts))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "docs": counts[counts > 0]}
        )

    partial_counts = labelled_df.select("label", "text").mapInArrow(
        count_features, "cell bigint, docs bigint"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("docs").alias("docs")).toArrow()
    )
    counts = np.zeros((2, cells_per_class))
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["docs"].to_numpy()
    class_sizes = counts[:, -1:] + 1
    rates = counts[:, :-1] / class_sizes + smoothing / class_sizes.sum()
    return np.log(rates[1] / rates[0]).astype(np.float32)


def _scale_features(
    offsets: np.ndarray, features: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Scale binary features by their log-count ratios and L2-normalise each text's vector."""
    values = ratios[features]
    doc_indices = offsets_to_parent_indices(offsets)
    norms = np.sqrt(np.bincount(doc_indices, values * values, len(offsets) - 1)).astype(
        np.float32
    )
    return values / np.maximum(norms, 1e-6)[doc_indices]


def fit_quality_model(
    features: pa.ListArray, labels: np.ndarray, ratios: np.ndarray, cost: float
) -> QualityModel:
    """Fit one SVM per fold, average the models, and calibrate with Platt scaling on the out-of-fold margins."""
    offsets, indices = from_list_array(features)
    examples = [
        (
            indices[start:stop],
            _scale_features(np.array([0, stop - start]), indices[start:stop], ratios),
        )
        for start, stop in pairwise(offsets)
    ]
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    weights = np.zeros(len(ratios))
    bias = 0.0
    margins = np.zeros(len(labels))
    if not positives or not negatives:
        return QualityModel(
            ratios,
            weights.astype(np.float32),
            0.0,
            np.log((positives + 1) / (negatives + 1)),
        )
    folds = np.argsort(np.argsort(labels, kind="stable")) % _CALIBRATION_FOLDS
    for fold in range(_CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        fold_weights, fold_bias = dual_coordinate_descent(
            [examples[i] for i in train_indices],
            2 * labels[train_indices] - 1,
            len(ratios),
            cost,
        )
        for holdout_index in np.flatnonzero(folds == fold):
            margins[holdout_index] = (
                fold_weights[examples[holdout_index][0]] @ examples[holdout_index][1]
                + fold_bias
            )
        weights = weights + fold_weights / _CALIBRATION_FOLDS
        bias = bias + fold_bias / _CALIBRATION_FOLDS
    slope, intercept = _fit_platt_scaling(
        margins, np.where(labels, 1 - 1 / (positives + 2), 1 / (negatives + 2))
    )
    return QualityModel(
        ratios, weights.astype(np.float32), slope, intercept + slope * bias
    )


def dual_coordinate_descent(
    examples: list[tuple[np.ndarray, np.ndarray]],
    signed_labels: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the hinge loss.

    Each example is a sparse ``(indices, values)`` pair. Each full pass is followed by passes over the active set:
    examples whose dual variable changed in the previous pass. The solver converges when no projected gradient in a
    full pass exceeds ``tolerance`` in magnitude.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(examples))
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    full_set = np.arange(len(examples))
    active_set = full_set
    while True:
        max_gradient, updated = 0.0, []
        for i in rng.permutation(active_set).tolist():
            indices, values = examples[i]
            gradient = signed_labels[i] * (weights[indices] @ values + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if dual != duals[i]:
                step = (dual - duals[i]) * signed_labels[i]
                weights[indices] += step * values
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
                updated.append(i)
        if max_gradient <= tolerance and active_set is full_set:
            return weights, bias
        active_set = full_set if max_gradient <= tolerance else np.array(updated)


def _fit_platt_scaling(margins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on the margins and return its slope and intercept (Platt, 1999)."""
    design_matrix = np.stack([margins, np.ones(len(margins))], axis=1)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ params
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits),
            (sigmoid(logits) - targets) @ design_matrix,
        )

    return minimize(loss_and_gradient, np.array([1.0, 0.0]))
