"""Tests that seeded estimates are deterministic and held-out data never leaks into training."""

import pytest
from pyspark.sql import functions as F

from ranktide.models import linear
from ranktide.models.provisional_ranks import estimate_ranks
from ranktide.models.spam import score_spam
from ranktide.operators import traversal
from ranktide.operators.estimates import rank_by_walks
from ranktide.queries.inputs import load_link_graph, sites
from ranktide.sources.tables import read_stored_ranks, read_table
from tests.comparing import by_id, collect_sorted_rows
from tests.expectations import compute_auc


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def graph(spark, sample_dir):
    return load_link_graph(spark, sample_dir)


def test_random_walks_are_deterministic_across_partitioning_and_hops_per_job(
    spark, skewed_spark, awkward_dir, monkeypatch
):
    expected = collect_sorted_rows(
        rank_by_walks(load_link_graph(spark, awkward_dir), damping=0.6)
    )
    monkeypatch.setattr(traversal, "SMALL_FRONT", 0)
    assert (
        collect_sorted_rows(
            rank_by_walks(load_link_graph(skewed_spark, awkward_dir), damping=0.6)
        )
        == expected
    )


def test_logistic_regression_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        linear.fit_logistic_regression(
            spark.range(100), [F.col("id"), F.col("id") % 7], F.col("id") > 30
        )


def test_held_out_labels_affect_auc_but_not_scores(spark, graph, sample_dir):
    labels_df = read_table(spark, sample_dir, "spam_labels")
    flipped_df = labels_df.selectExpr(
        "id", "if(id % 5 = 0, NOT is_spam, is_spam) AS is_spam"
    )
    original_result, flipped_result = (
        score_spam(graph, sites(spark, sample_dir), df)
        for df in (labels_df, flipped_df)
    )
    scores = by_id(original_result.scores, "spam_score")
    assert by_id(flipped_result.scores, "spam_score") == pytest.approx(scores)
    held_out = [
        (scores[page], is_spam)
        for page, is_spam in collect_sorted_rows(labels_df)
        if page % 5 == 0 and page in scores
    ]
    auc = compute_auc(
        *(
            [score for score, is_spam in held_out if is_spam is label]
            for label in (True, False)
        )
    )
    assert (original_result.held_out_auc, flipped_result.held_out_auc) == pytest.approx(
        (auc, 1 - auc)
    )


def test_single_class_labels_give_constant_scores(spark, graph, sample_dir):
    result = score_spam(
        graph,
        sites(spark, sample_dir),
        read_table(spark, sample_dir, "spam_labels").filter("is_spam"),
    )
    assert len(set(by_id(result.scores, "spam_score").values())) == 1
    assert result.held_out_auc is None


def test_held_out_ranks_do_not_affect_estimates(spark, graph, sample_dir):
    ranks_df = read_stored_ranks(spark, sample_dir)
    full = estimate_ranks(graph, ranks_df)
    train_only = estimate_ranks(graph, ranks_df.filter("id % 5 <> 0"))
    assert by_id(train_only.estimates, "rank_estimate") == pytest.approx(
        by_id(full.estimates, "rank_estimate")
    )
    assert full.error < 0.7 * full.baseline_error and train_only.error is None


def test_insufficient_training_data_gives_constant_estimates(spark, graph, sample_dir):
    ranks_df = read_stored_ranks(spark, sample_dir)
    for predicate, expected in (
        ("id % 5 = 0", 1 / graph.vertex_count),
        ("id = 1", by_id(ranks_df, "rank")[1]),
    ):
        estimates = by_id(
            estimate_ranks(graph, ranks_df.filter(predicate)).estimates, "rank_estimate"
        )
        assert list(estimates.values()) == pytest.approx(
            [expected] * graph.vertex_count
        )
