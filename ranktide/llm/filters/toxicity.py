"""Toxicity classifier based on multiple-instance learning: scores sentences using only document-level labels.

The odds that a sentence is toxic are the sum of the weights of its cue terms, so a sentence without cues
scores 0 and length alone never makes a document toxic. A document is toxic if any of its sentences is, so its
score is their noisy-OR, ``1 - (1 - leak) * product(1 - sentence score)``. The sentence model is trained by
maximising the likelihood of the document labels, and can then locate the toxic sentences.

Scores are represented as hazards, ``-log(1 - score)``, which are additive under a noisy-OR.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import max_or_zero
from ranktide.llm.common.batches import (
    apply_to_texts,
    to_list_array,
    from_list_array,
    split_texts,
    distinct_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slices,
)
from ranktide.llm.common.documents import text_or_empty
from ranktide.llm.common.fitting import labelled_sample, labelled_texts, minimize
from ranktide.plans.scratch import keep
from ranktide.plans.shipping import ship_package

TOXIC_SCORE = 0.7
STEM_LETTERS = (4, 6)

# A cue must be at least this many times more likely in a toxic document than in a clean one. Otherwise, on a large
# training set, common words with only a weak association would pass the significance test.
MIN_CUE_RATIO = 5

_PREDICTION_TYPE = "score double, sentences array<struct<start: bigint, length: bigint, score: double>>"


def split_sentences(texts: pa.Array) -> pa.ListArray:
    """Split texts after each newline, and after each ``.``, ``?`` or ``!`` that is followed by a space."""

    def sentence_end_mask(data: np.ndarray) -> np.ndarray:
        return (data[:-1] == ord("\n")) | (
            np.isin(data[:-1], list(b".?!"), kind="sort") & (data[1:] == ord(" "))
        )

    return split_texts(texts, sentence_end_mask)


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the term dictionary, and the text index and term index of each occurrence.

    Terms are lowercased alphanumeric words and their stems. A stem is a prefix of ``STEM_LETTERS`` letters
    followed by a hyphen, so inflections of a word share a term.
    """
    chunks = pc.ascii_split_whitespace(texts)
    encoded_chunks = chunks.values.dictionary_encode()
    parts = pc.split_pattern_regex(
        pc.utf8_lower(encoded_chunks.dictionary), r"[^\pL\pM\pN]+"
    )
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values.filter(is_word)
    stems = [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, size), "-", "")
        for size in STEM_LETTERS
    ]
    terms = pa.concat_arrays([words, *stems]).dictionary_encode()
    # Skip stems that cover the whole word to avoid double counting.
    is_term = pc.utf8_length(words).to_numpy()[:, None] > np.array([0, *STEM_LETTERS])
    term_offsets = lengths_to_offsets(is_term.sum(axis=1))[
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    ]
    chunk_terms = to_list_array(
        term_offsets, terms.indices.to_numpy().reshape(is_term.T.shape).T[is_term]
    )
    chunk_offsets, term_indices = from_list_array(
        chunk_terms.take(encoded_chunks.indices)
    )
    return (
        terms.dictionary,
        offsets_to_parent_indices(chunk_offsets[chunks.offsets.to_numpy()]),
        term_indices,
    )


def _find_cues(sentences: pa.Array, cues: pa.Array) -> pa.ListArray:
    """Return the distinct cues in each sentence, as indices into ``cues``."""
    terms, sentence_indices, term_indices = _extract_terms(sentences)
    cue_indices = pc.index_in(terms, cues).fill_null(-1).to_numpy()[term_indices]
    return distinct_lists(
        sentence_indices[cue_indices >= 0],
        cue_indices[cue_indices >= 0],
        len(sentences),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model: cue words and stems, their additive weights in sentence odds, and the leak (baseline hazard)."""

    cues: pa.Array
    weights: np.ndarray
    leak: float

    def judge(self, texts: pa.Array, min_sentence_score: float) -> pa.StructArray:
        """Return each text's score and the code point spans of sentences scoring at least ``min_sentence_score``."""
        sentences = split_sentences(texts)
        sentence_offsets = sentences.offsets.to_numpy()
        cue_offsets, cue_indices = from_list_array(
            _find_cues(sentences.values, self.cues)
        )
        odds = np.bincount(
            offsets_to_parent_indices(cue_offsets),
            self.weights[cue_indices],
            len(sentences.values),
        )
        text_indices = offsets_to_parent_indices(sentence_offsets)
        hazards = self.leak + np.bincount(text_indices, np.log1p(odds), len(texts))
        bounds = lengths_to_offsets(pc.utf8_length(sentences.values).to_numpy())
        columns = [
            bounds[:-1] - bounds[sentence_offsets[text_indices]],
            np.diff(bounds),
            odds / (1 + odds),
        ]
        is_flagged = columns[-1] >= min_sentence_score
        spans = pa.StructArray.from_arrays(
            [column[is_flagged] for column in columns], ["start", "length", "score"]
        )
        spans_by_text = to_list_array(
            lengths_to_offsets(is_flagged)[sentence_offsets], spans
        )
        return pa.StructArray.from_arrays(
            [-np.expm1(-hazards), spans_by_text], ["score", "sentences"]
        )


def _predict_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float
) -> Column:
    return apply_to_texts(
        docs.sparkSession,
        lambda texts: model.judge(texts, min_sentence_score),
        _PREDICTION_TYPE,
        text_or_empty(),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.2
) -> DataFrame:
    """Return ``(doc_id, score, sentences)`` for every row, scoring each text independently and without truncation.

    ``sentences`` holds ``(start, length, score)`` for each flagged sentence, in zero-based code points. A null or
    empty text has no sentences and gets the baseline score from the leak. Null and duplicate ids are preserved,
    other columns are ignored, and empty input returns an empty DataFrame.
    """
    scored = docs.select(
        "doc_id", _predict_toxicity(docs, model, min_sentence_score).alias("verdict")
    )
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_SCORE
) -> DataFrame:
    """Filter to rows scoring below ``threshold``, preserving all columns. Does not trigger a shuffle."""
    return docs.filter(_predict_toxicity(docs, model, np.inf)["score"] < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_cues: int = 5_000,
    min_evidence: float = 7,
) -> ToxicityModel:
    """Train on ``labels``, a table of ``(doc_id, label)``; see ``labelled_texts`` for which rows are used.

    Cues are selected from all labelled documents: the ``max_cues`` terms most strongly associated with label 1
    whose G statistic is at least ``min_evidence``. Their weights are fitted on at most ``max_examples`` documents.
    A harmless word that happens to occur only in toxic examples is indistinguishable from a rare insult.
    With fewer than two classes no cues are selected, and every text gets the smoothed positive rate.
    """
    cues = _select_cues(labelled_texts(docs, labels), max_cues, min_evidence)

    def build_cue_bags(texts: pa.Array) -> pa.ListArray:
        sentences = split_sentences(texts)
        sentence_cues = _find_cues(sentences.values, cues)
        has_cue = sentence_cues.value_lengths().to_numpy() > 0
        return to_list_array(
            lengths_to_offsets(has_cue)[sentences.offsets.to_numpy()],
            sentence_cues.filter(has_cue),
        )

    bags = apply_to_texts(
        docs.sparkSession, build_cue_bags, "array<array<int>>", F.col("text")
    )
    sample = (
        labelled_sample(docs, labels, max_examples)
        .select("doc_id", "label", bags.alias("bag"))
        .toArrow()
    )
    sample = sample.sort_by("doc_id")
    return ToxicityModel(
        cues,
        *fit_noisy_or(
            sample["bag"].combine_chunks(), sample["label"].to_numpy(), len(cues)
        ),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial toxic and total document frequencies per term. The null term counts every document."""
    for batch in batches:
        for row_slice in slices(batch["text"], size=4 << 20):
            labels = batch["label"][row_slice].to_numpy()
            terms, doc_indices, term_indices = _extract_terms(batch["text"][row_slice])
            offsets, doc_terms = from_list_array(
                distinct_lists(doc_indices, term_indices, len(labels))
            )
            toxic_counts = np.bincount(
                doc_terms[labels[offsets_to_parent_indices(offsets)] == 1],
                minlength=len(terms),
            )
            yield pa.record_batch(
                {
                    "term": pa.concat_arrays([terms, pa.nulls(1, terms.type)]),
                    "toxic": np.append(toxic_counts, labels.sum()),
                    "docs": np.append(
                        np.bincount(doc_terms, minlength=len(terms)), len(labels)
                    ),
                }
            )


def _select_cues(labelled: DataFrame, max_cues: int, min_evidence: float) -> pa.Array:
    ship_package(labelled.sparkSession)
    partial_counts = labelled.select("label", "text").mapInArrow(
        _count_terms, "term string, toxic bigint, docs bigint"
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")
    )
    materialized = keep(
        term_counts.filter("toxic > 0"),
        toxic=max_or_zero("toxic"),
        docs=max_or_zero("docs"),
    )
    n_toxic = F.col("toxic").cast("double")
    n_docs = F.col("docs").cast("double")
    total_toxic, total_docs = (
        F.lit(float(materialized.totals[name])) for name in ("toxic", "docs")
    )
    g_statistic = 2 * (
        _log_likelihood(n_toxic, n_docs)
        + _log_likelihood(total_toxic - n_toxic, total_docs - n_docs)
        - _log_likelihood(total_toxic, total_docs)
    )
    meets_min_ratio = (
        n_toxic * (total_docs - total_toxic)
        >= MIN_CUE_RATIO * (n_docs - n_toxic) * total_toxic
    )
    candidates = materialized.frame.filter(
        meets_min_ratio & (g_statistic >= min_evidence)
    )
    cues = candidates.orderBy(g_statistic.desc(), "term").limit(max_cues).collect()
    materialized.release()
    return pa.array([cue.term for cue in cues], pa.string())


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the observed success rate."""
    return sum(
        F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )


def fit_noisy_or(
    bags: pa.ListArray,
    labels: np.ndarray,
    cue_count: int,
    l1_reg: float = 0.05,
    l2_reg: float = 0.03,
) -> tuple[np.ndarray, float]:
    """Fit the cue weights and leak by penalised maximum likelihood. Each bag lists a document's cues per sentence.

    Weights are scaled squares of the parameters, so they are non-negative and no word can lower a sentence's score.
    The elastic net penalty is ``l1_reg * sum(weights) + l2_reg / 2 * sum(weights ** 2)``.
    """
    cue_offsets, cue_indices = from_list_array(bags.flatten())
    sentence_indices = offsets_to_parent_indices(cue_offsets)
    bag_indices = offsets_to_parent_indices(
        lengths_to_offsets(bags.value_lengths().to_numpy())
    )
    # Smooth with one toxic and one clean pseudo-document without cues, so the leak stays positive and finite.
    is_toxic = np.append(labels == 1, [True, False])
    # Loss curvature grows with a cue's count in clean documents. Preconditioning by it greatly speeds up convergence.
    scales = 1 / (
        1
        + np.bincount(cue_indices, ~is_toxic[bag_indices[sentence_indices]], cue_count)
    )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = scales * params[:-1] ** 2
        leak = np.exp(params[-1])
        odds = np.bincount(sentence_indices, weights[cue_indices], len(bag_indices))
        hazards = leak + np.bincount(bag_indices, np.log1p(odds), len(is_toxic))
        scores = -np.expm1(-hazards)
        hazard_grad = np.where(is_toxic, 1 - 1 / scores, 1.0)
        odds_grad = hazard_grad[bag_indices] / (1 + odds)
        weight_grad = (
            np.bincount(cue_indices, odds_grad[sentence_indices], cue_count)
            + l1_reg
            + l2_reg * weights
        )
        penalty = l1_reg * weights.sum() + l2_reg / 2 * weights @ weights
        loss = hazards[~is_toxic].sum() - np.log(scores[is_toxic]).sum() + penalty
        return loss, np.append(
            2 * scales * params[:-1] * weight_grad, leak * hazard_grad.sum()
        )

    fitted_params = minimize(
        loss_and_grad, np.append(np.full(cue_count, 0.5), np.log(0.01))
    )
    return scales * fitted_params[:-1] ** 2, float(np.exp(fitted_params[-1]))
