"""Tests for text metrics, the beta prior and host-level filtering."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ranktide.llm.filters.host_rules import fit_prior, extract_host, evaluate_host_rules
from ranktide.llm.queries import host_verdicts
from ranktide.sources.tables import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, split_words

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id, text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 10 or 100 * repeated > 20 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_metrics_match_brute_force_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "a\n", "#\t", "\n", " \n", "b\r\n", "ab "]
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(fragments, k=n // 4))) for n in range(300)
    ]
    rows += [
        (20, "go " * 5),
        (21, "go " * 6),
        (22, "go " * 50_000),
        (23, f"a b c d e {prose(0, 40)} a b c d e"),
    ]
    actual = collect_sorted_rows(
        evaluate_host_rules(documents(spark, rows), F.col("source")), *METRIC_COLUMNS
    )
    assert sorted(actual, key=str) == sorted(
        (compute_expected_metrics(*row[:2]) for row in rows), key=str
    )


def test_host_is_rejected_only_with_sufficient_evidence(skewed_spark):
    good = prose(0, 30)
    short = "too short"
    noisy = prose(0, 30).replace(" ", " | ")
    texts_by_host = {
        f"fine{i}": [good] * (20 - i % 4) + [short] * (i % 4) for i in range(30)
    }
    texts_by_host |= {
        "farm": [noisy] * 20 + [short] * 8 + [good] * 4,
        "new": [noisy],
        None: [short] * 9 + [good],
    }
    rows = [
        (0, text, "en", host) for host, texts in texts_by_host.items() for text in texts
    ]
    result_df = evaluate_host_rules(documents(skewed_spark, rows), F.col("source"))
    kept_counts = Counter(
        host
        for host, is_kept in collect_sorted_rows(result_df, "host", "kept")
        if is_kept
    )
    assert (
        kept_counts["farm"],
        kept_counts["new"],
        kept_counts[None],
        kept_counts["fine3"],
    ) == (0, 1, 1, 17)
    rates = dict(collect_sorted_rows(result_df, "host", "host_rate"))
    assert (
        rates[None] is None
        and 0 < rates["fine0"] < rates["new"] < 0.5 < rates["farm"] < 28 / 32
    )


def create_hosts_df(spark, rows):
    return create_literal_df(spark, "host_docs bigint, host_failures bigint", rows)


def test_fit_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 80, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    assert fit_prior(
        create_hosts_df(spark, zip(sizes, failures, strict=True)), 2
    ) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    ("hosts", "prior"),
    [
        ([], (0, 2)),
        ([(10, 3)], (0.3, 10)),
        ([(5, 0), (5, 0)], (0, 10)),
        ([(9, 9), (9, 0)], (0.5, 2)),
    ],
)
def test_fit_prior_handles_degenerate_moments(spark, hosts, prior):
    assert fit_prior(create_hosts_df(spark, hosts), 2) == pytest.approx(prior)


def test_extracts_host_from_url(spark):
    urls = create_literal_df(
        spark,
        "url string",
        zip(["https://WWW.Example.org:8/a?b", "http://m.a.example", "::", None]),
    )
    assert collect_sorted_rows(urls.select(extract_host(F.col("url")))) == [
        (None,),
        (None,),
        ("a.example",),
        ("example.org",),
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_host_rules(documents(spark), F.col("source")).collect() == []


def test_sample_corpus_matches_brute_force_with_no_hosts_rejected(
    spark, sample_dir, sample_texts
):
    expected = [
        compute_expected_metrics(*document) for document in sorted(sample_texts.items())
    ]
    assert collect_sorted_rows(
        host_verdicts(spark, sample_dir), *METRIC_COLUMNS, "kept"
    ) == [(*row, not row[-1]) for row in expected]
