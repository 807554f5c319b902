"""Rule-based document quality filters, and host-level filtering by rule failure rate.

Raw failure rates are noisy for hosts with few documents, so they are shrunk towards a beta prior estimated
from all hosts (empirical Bayes). A host is rejected only when its own evidence outweighs that prior.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.llm.common.documents import (
    WORD,
    bind,
    row_key,
    text_or_empty,
    extract_words,
)
from ranktide.plans.scratch import keep
from ranktide.plans.skew import GroupTotals

WINDOW_WORDS = 5
SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rules:
    """Word count and repetition rules reject a document. Symbol and duplicate line rules only count against its host.

    A host is rejected if its smoothed failure rate exceeds ``max_host_rate``. The prior strength is at least
    ``min_prior_docs`` documents, so that a single bad page does not get a host rejected.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    max_host_rate: float = 0.5
    min_prior_docs: float = 2.0

    def base_failed(self) -> Column:
        """Return whether a row of ``text_metrics`` fails a rule that rejects the document."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        """Return whether a row of ``text_metrics`` fails any rule."""
        too_many_symbols = 100 * F.col(
            "n_symbols"
        ) > self.max_symbols_per_100_words * F.col("n_words")
        too_many_dup_lines = 100 * F.col(
            "n_dup_lines"
        ) > self.max_dup_line_percent * F.col("n_lines")
        return self.base_failed() | too_many_symbols | too_many_dup_lines


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates, parameterised by its mean and its strength as a document pseudo-count."""

    mean: float
    strength: float

    def posterior_mean(self, n_failures: Column, n_docs: Column) -> Column:
        """Return a host's smoothed failure rate."""
        return (n_failures + self.mean * self.strength) / (n_docs + self.strength)


def evaluate_host_rules(
    docs_df: DataFrame, host: Column, rules: Rules = Rules()
) -> DataFrame:
    """Return each row's ``text_metrics`` with ``base_failed``, ``host``, ``host_rate``, ``host_kept`` and ``kept``.

    ``host`` gives each document's domain, e.g. ``extract_host(F.col("url"))``. A document is kept if it passes
    the base rules and its host is kept. If the host is null, the rate is null and only the base rules apply.
    Null or empty text has no words and fails. Rows with null or duplicate ids are still counted. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    metrics_df = docs_df.select(
        row_key(), host.alias("host"), text_metrics(text_or_empty()).alias("measures")
    )
    materialised_df = keep(metrics_df).frame.select(
        "row_key.doc_id", "measures.*", "host", "row_key"
    )
    with_host_df = materialised_df.filter("host IS NOT NULL")
    host_totals = GroupTotals(
        with_host_df,
        ["host"],
        "host_docs",
        F.count_if(rules.any_failed()).alias("host_failures"),
    )
    rate = fit_prior(host_totals.frame, rules.min_prior_docs).posterior_mean(
        F.col("host_failures"), F.col("host_docs")
    )
    with_rate_df = host_totals.attach(with_host_df).withColumn("host_rate", rate)
    host_kept = F.coalesce(F.col("host_rate") <= rules.max_host_rate, F.lit(True))
    return (
        materialised_df.filter("host IS NULL")
        .unionByName(with_rate_df, allowMissingColumns=True)
        .withColumns({"base_failed": rules.base_failed(), "host_kept": host_kept})
        .withColumn("kept", F.col("host_kept") & ~F.col("base_failed"))
    )


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL without a leading ``www.`` or ``m.``, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def fit_prior(hosts_df: DataFrame, min_strength: float) -> BetaPrior:
    """Fit a beta prior to ``(host_docs, host_failures)`` by the method of moments (Kleinman, 1973).

    Lower overdispersion across hosts gives a stronger prior, capped at the total document count.
    """
    n_docs = F.col("host_docs").cast("double")
    n_failures = F.col("host_failures").cast("double")
    n_hosts, total_docs, total_failures, sum_sq_sizes, weighted_sum_sq_rates = (
        hosts_df.select(
            F.count("*"),
            F.sum(n_docs),
            F.sum(n_failures),
            F.sum(n_docs * n_docs),
            F.sum(n_failures * n_failures / n_docs),
        ).first()
    )
    if not n_hosts:
        return BetaPrior(0.0, min_strength)
    mean = total_failures / total_docs
    bernoulli_var = mean * (1 - mean)
    excess_var = (
        weighted_sum_sq_rates - total_docs * mean**2 - bernoulli_var * (n_hosts - 1)
    )
    max_excess_var = bernoulli_var * (
        total_docs - sum_sq_sizes / total_docs - (n_hosts - 1)
    )
    strength = (
        min(max_excess_var / excess_var - 1, total_docs)
        if excess_var > 0 < max_excess_var
        else total_docs
    )
    return BetaPrior(mean, max(strength, min_strength))


def text_metrics(text: Column) -> Column:
    """Return a struct of counts computed over the full text.

    ``word_chars`` counts code points in words. ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeat_words(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(
        extract_words(text),
        lambda words: bind(lines_with_words, lambda lines: build_metrics(words, lines)),
    )


def _repeat_words(words: Column) -> Column:
    """Count words in repeated n-grams. Hashes cheaply prune most texts and n-grams before the exact comparison."""

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(gaps, F.lit(0), lambda acc, gap: acc + gap)

    def count_repeated_words(hashes: Column) -> Column:
        candidate_starts = _items_with_duplicate_key(
            all_starts, lambda start: F.element_at(hashes, start)
        )
        duplicate_starts = _items_with_duplicate_key(
            candidate_starts, lambda start: F.array_join(get_ngram(start), " ")
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            bind(F.sort_array(duplicate_starts), count_covered_words)
        )

    all_starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    ngram_hashes = F.transform(all_starts, lambda start: F.xxhash64(get_ngram(start)))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(
        bind(ngram_hashes, count_repeated_words)
    )


def _items_with_duplicate_key(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the array items with a non-unique key, found by sorting and comparing adjacent keys."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def has_adjacent_duplicate(entry: Column, index: Column) -> Column:
            return entry["key"].isin(
                F.get(sorted_entries, index - 1)["key"],
                F.get(sorted_entries, index + 1)["key"],
            )

        return F.filter(sorted_entries, has_adjacent_duplicate)["item"]

    entries = F.transform(
        items, lambda item: F.struct(key_fn(item).alias("key"), item.alias("item"))
    )
    return bind(F.sort_array(entries), select_duplicates)
