"""Tests for hierarchical token budget allocation and per-leaf document sampling."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ranktide.llm.mixing import Level, mix
from ranktide.llm.queries import mixed_documents
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words

LEVELS = [Level("lang", {"en": 1, "de": 1, "xx": 0}), Level("source", {"large": 2})]


def create_corpus_df(spark, tokens_by_leaf):
    """Create ten-word documents to fill each leaf's token count."""
    leaves = [
        leaf for leaf, tokens in tokens_by_leaf.items() for _ in range(tokens // 10)
    ]
    return documents(
        spark, [(doc_id, "word " * 10, *leaf) for doc_id, leaf in enumerate(leaves)]
    )


def collect_budgets(mixture):
    return {tuple(row.leaf): row.budget for row in mixture.budgets.collect()}


TOKENS_BY_LEAF = {
    ("en", "tiny"): 20,
    ("en", "mid"): 300,
    ("en", "large"): 1000,
    ("de", "mid"): 2000,
    ("xx", "mid"): 500,
}


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        pytest.param(80, [10, 10, 20, 40, 0], id="no shortage"),
        pytest.param(640, [20, 100, 200, 320, 0], id="siblings make up for it"),
        pytest.param(2400, [20, 300, 880, 1200, 0], id="a second sibling runs short"),
        pytest.param(
            3000, [20, 300, 1000, 1680, 0], id="the parent's sibling makes up for it"
        ),
        pytest.param(9999, [20, 300, 1000, 2000, 0], id="everything runs short"),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, total, budgets):
    mixture = mix(
        create_corpus_df(spark, TOKENS_BY_LEAF),
        LEVELS,
        total_tokens=total,
        max_epochs=1,
    )
    assert collect_budgets(mixture) == dict(zip(TOKENS_BY_LEAF, budgets, strict=True))


def allocate_fair_shares(capacities, weights, total):
    """Allocate ``total`` by weight, capping each source at its capacity and redistributing the remainder."""
    shares = {
        name: total * weights[name] / sum(weights[other] for other in capacities)
        for name in capacities
    }
    capped = {
        name: capacity
        for name, capacity in capacities.items()
        if capacity < shares[name]
    }
    uncapped = {
        name: capacity for name, capacity in capacities.items() if name not in capped
    }
    return (
        capped | allocate_fair_shares(uncapped, weights, total - sum(capped.values()))
        if capped
        else shares
    )


def test_high_fanout_node_allocates_fair_shares(spark, skewed_spark):
    capacities = {f"host{i}": 10 * (1 + i * i % 17) for i in range(60)} | {None: 90}
    weights = {name: 1 + i % 3 for i, name in enumerate(capacities) if name}
    tokens = {("en", name): capacity for name, capacity in capacities.items()} | {
        ("de", "host0"): 5000
    }
    levels = [Level("lang"), Level("source", weights)]
    default_budgets, skewed_budgets = (
        collect_budgets(
            mix(
                create_corpus_df(session, tokens),
                levels,
                total_tokens=2 * 3001,
                max_epochs=1,
            )
        )
        for session in (spark, skewed_spark)
    )
    english_budgets = {name: skewed_budgets["en", name] for name in capacities}
    assert (
        default_budgets == skewed_budgets
        and sum(english_budgets.values()) == skewed_budgets["de", "host0"] == 3001
    )
    assert english_budgets == pytest.approx(
        allocate_fair_shares(capacities, weights | {None: 1}, 3001), abs=0.999
    )


def test_leaf_budget_is_filled_with_full_epochs_then_exact_remainder(skewed_spark):
    mixture = mix(
        create_corpus_df(skewed_spark, TOKENS_BY_LEAF),
        LEVELS,
        total_tokens=5003,
        max_epochs=3,
    )
    budgets = collect_budgets(mixture)
    epoch_tokens = defaultdict(Counter)
    rows = mixture.selection.collect()
    for row in rows:
        epoch_tokens[tuple(row.leaf)][row.epoch] += row.tokens_taken
    assert sum(budgets.values()) == 5003 and len(
        {(row.doc_id, row.epoch) for row in rows}
    ) == len(rows)
    for leaf, tokens in TOKENS_BY_LEAF.items():
        full_epochs, remainder = divmod(budgets[leaf], tokens)
        assert (
            epoch_tokens[leaf]
            == Counter(
                dict.fromkeys(range(full_epochs), tokens) | {full_epochs: remainder}
            )
            and len(epoch_tokens[leaf]) <= 3
        )
    assert (
        max(
            Counter(
                tuple(row.leaf) for row in rows if row.tokens_taken < row.n_tokens
            ).values()
        )
        == 1
    )


def test_selection_is_deterministic_per_seed_and_grows_with_budget(spark, skewed_spark):
    def collect_selection(session, total, seed):
        mixture = mix(
            create_corpus_df(session, TOKENS_BY_LEAF),
            LEVELS,
            total_tokens=total,
            seed=seed,
        )
        return set(collect_sorted_rows(mixture.selection, "doc_id", "epoch"))

    baseline = collect_selection(spark, 900, seed=1)
    assert (
        baseline
        == collect_selection(skewed_spark, 900, seed=1)
        != collect_selection(spark, 900, seed=2)
    )
    assert baseline < collect_selection(spark, 1500, seed=1)


def test_selects_all_edge_case_rows_with_tokens(spark):
    selection = mix(documents(spark, EDGE_CASE_ROWS), LEVELS, max_epochs=1).selection
    expected = [
        (row[0], len(split_words(row[1])))
        for row in EDGE_CASE_ROWS
        if split_words(row[1])
    ]
    assert sorted(
        collect_sorted_rows(selection, "doc_id", "tokens_taken"), key=str
    ) == sorted(expected, key=str)


def test_accepts_custom_token_count_column(spark):
    docs = documents(spark, [(1, "four"), (2, None), (3, "seven..")])
    assert collect_sorted_rows(
        mix(docs, LEVELS, tokens=F.col("n_chars")).selection, "doc_id", "tokens_taken"
    ) == [(1, 4), (3, 7)]


def test_empty_input_returns_empty_selection(spark):
    assert mix(documents(spark), LEVELS).selection.collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        Level("lang", {"en": -1})


def test_sample_corpus_mixture_matches_domain_weights(spark, sample_dir, sample_texts):
    total = sum(len(split_words(text)) for text in sample_texts.values())
    tokens = dict(
        collect_sorted_rows(
            mixed_documents(spark, sample_dir).groupBy("domain").sum("tokens_taken")
        )
    )
    assert tokens == pytest.approx(
        {"web": 0.5 * total, "curated": 0.3 * total, "community": 0.2 * total}, abs=1
    )
