"""Tests for the quality and toxicity classifiers. The toxic words are made-up placeholders."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ranktide.llm.common import fitting
from ranktide.llm.common.fitting import labelled_sample, labelled_texts, minimize
from ranktide.llm.filters.quality import (
    dual_coordinate_descent,
    score_quality,
    train_quality_model,
)
from ranktide.llm.filters.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    split_sentences,
    train_toxicity_model,
)
from ranktide.llm.queries import quality_scores, toxicity_scores
from ranktide.sources.tables import create_literal_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

TOXIC_WORDS = ["grobnik", "snarfle", "wazzock"]
MODELS = {
    "quality": (train_quality_model, score_quality),
    "toxicity": (train_toxicity_model, score_toxicity),
}


def create_labels_df(spark, rows=()):
    return create_literal_df(spark, "doc_id bigint, label int", rows)


@pytest.fixture(scope="module")
def insulting(spark):
    """Return documents and labels. Every fourth document is toxic, and the next three share its non-toxic words."""
    rng = random.Random(0)
    phrases = [
        f"{prose(-(n // 4), 2)} {rng.choice(TOXIC_WORDS) if n % 4 == 0 else 'friend'}"
        for n in range(240)
    ]
    rows = [
        (n, f"{prose(n // 4, 40)}. {phrase}! {prose(n // 4 + 0.5, 40)}")
        for n, phrase in enumerate(phrases)
    ]
    return documents(spark, rows), create_labels_df(
        spark, [(n, int(n % 4 == 0)) for n in range(240)]
    )


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        )

    assert minimize(
        rosenbrock, np.array([-1.2, 1.0]), tolerance=1e-14
    ) == pytest.approx([1, 1], abs=1e-4)


def test_dual_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 3))
    signs = np.where(points @ [1, -2, 0] + rng.normal(size=60) > 0.5, 1, -1)
    weights, bias = dual_coordinate_descent(
        [(np.arange(3), point) for point in points], signs, 3, 0.5, tolerance=1e-8
    )

    def objective(solution):
        return (
            solution @ solution / 2
            + 0.5
            * np.maximum(0, 1 - signs * (points @ solution[:3] + solution[3])).sum()
        )

    optimum = np.append(weights, bias)
    assert all(
        objective(optimum) < objective(optimum + noise)
        for noise in rng.normal(scale=1e-3, size=(300, 4))
    )


def test_invalid_labels_are_ignored_and_sample_size_is_capped(spark, skewed_spark):
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 0),
        (4, None),
        (5, 7),
        (None, 1),
        (9, 0),
        (99, 1),
    ]
    docs = documents(spark, EDGE_CASE_ROWS)
    labels = create_labels_df(spark, label_rows)
    assert collect_sorted_rows(labelled_texts(docs, labels), "doc_id", "label") == [
        (1, 1),
        (1, 1),
        (3, 0),
        (9, 0),
        (9, 0),
    ]
    assert collect_sorted_rows(labelled_sample(docs, labels, 9), "doc_id") == [
        (1,),
        (3,),
        (9,),
    ]
    sample = collect_sorted_rows(labelled_sample(docs, labels, 2))
    reordered_docs = documents(skewed_spark, EDGE_CASE_ROWS[::-1])
    assert len(sample) == 2 and sample == collect_sorted_rows(
        labelled_sample(reordered_docs, create_labels_df(skewed_spark, label_rows), 2)
    )


def test_labels_are_broadcast_only_within_threshold(skewed_spark, monkeypatch):
    docs = documents(skewed_spark, EDGE_CASE_ROWS)
    labels = create_labels_df(skewed_spark, [(1, 1), (3, 0)])
    broadcast_df = labelled_texts(docs, labels)
    monkeypatch.setattr(fitting, "MAX_BROADCAST_LABELS", 1)
    shuffle_df = labelled_texts(docs, labels)
    assert (
        "Broadcast" in get_physical_plan(broadcast_df)
        and "Broadcast" not in get_physical_plan(shuffle_df)
        and collect_sorted_rows(broadcast_df) == collect_sorted_rows(shuffle_df)
    )


@pytest.mark.parametrize("kind", MODELS)
def test_training_and_scoring_handle_edge_case_rows(spark, insulting, kind):
    (train, score), (docs, labels) = MODELS[kind], insulting
    edge_case_docs = documents(spark, EDGE_CASE_ROWS)
    model = train(docs.union(edge_case_docs), labels)
    scores = collect_sorted_rows(score(edge_case_docs, model), "doc_id", "score")
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for (doc_id,) in collect_sorted_rows(edge_case_docs, "doc_id")
    ]
    assert (
        all(0 <= value <= 1 for _, value in scores)
        and dict(scores)[3] == dict(scores)[4] == dict(scores)[5]
    )
    assert score(documents(spark), model).collect() == []


@pytest.mark.parametrize("kind", MODELS)
@pytest.mark.parametrize(
    ("given", "expected"),
    [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4), ([(1, 1), (2, 1)], 3 / 4)],
)
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, kind, given, expected
):
    (train, score), docs = MODELS[kind], documents(spark, [(1, "some text"), (2, None)])
    model = train(docs if given else documents(spark), create_labels_df(spark, given))
    assert [row.score for row in score(docs, model).collect()] == pytest.approx(
        [expected] * 2, abs=1e-3
    )


def test_split_sentences_is_lossless():
    assert split_sentences(pa.array(["Ä b. 3.5 c?\n\nd! ", "", "e."])).to_pylist() == [
        ["Ä b.", " 3.5 c?\n", "\n", "d!", " "],
        [],
        ["e."],
    ]


def test_document_score_is_noisy_or_of_sentence_scores():
    model = ToxicityModel(
        pa.array(["grob-", "snarfle"]), np.array([1.0, 2.0]), leak=-np.log(0.9)
    )
    (prediction,) = model.judge(
        pa.array(["Grobniks! Fine. A grobnik, (SNARFLE) snarfle."]), 0.1
    ).to_pylist()
    assert [sentence["score"] for sentence in prediction["sentences"]] == [1 / 2, 3 / 4]
    assert prediction["score"] == pytest.approx(1 - 0.9 * (1 / 2) * (1 / 4))


def test_model_trained_on_document_labels_locates_toxic_sentence_at_end_of_long_text(
    spark, insulting
):
    model = train_toxicity_model(*insulting)
    clean_text = "😀 " + prose("long", 50_000)
    toxic_text = f"{clean_text}. You Snarfle! Goodbye."
    docs = documents(spark, [(1, clean_text), (2, toxic_text)])
    (_, clean_score, clean_spans), (_, toxic_score, (toxic_span,)) = (
        collect_sorted_rows(score_toxicity(docs, model))
    )
    assert clean_score < 0.1 and clean_spans == [] and toxic_score > 0.7
    assert (
        toxic_text[toxic_span.start : toxic_span.start + toxic_span.length]
        == " You Snarfle!"
    )
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(
        docs.filter("doc_id = 1")
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "least_f1"),
    [(quality_scores, "quality", 0, 5, 0.97), (toxicity_scores, "toxic", 1, 3, 0.88)],
)
def test_held_out_f1_meets_threshold_without_label_leakage(
    spark, data_root, tmp_path, query, label, fold, folds, least_f1
):
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row[label]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % folds == fold
    }
    scored = collect_sorted_rows(
        query(spark, str(data_root / "sf0.1")),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    assert {
        doc_id for doc_id, is_held_out, *_ in scored if is_held_out
    } >= held_out.keys()
    y_true, y_pred = np.array(
        [(held_out[row[0]], row[3]) for row in scored if row[0] in held_out]
    ).T
    for class_label in (0, 1):
        true_mask = y_true == class_label
        pred_mask = y_pred == class_label
        assert 2 * (true_mask & pred_mask).sum() >= least_f1 * (
            true_mask.sum() + pred_mask.sum()
        )

    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    flipped = [
        row | {label: 1 - row[label]} if row["doc_id"] in held_out else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    assert (
        collect_sorted_rows(
            query(spark, str(tmp_path)), "doc_id", "held_out", "score", "predicted"
        )
        == scored
    )
