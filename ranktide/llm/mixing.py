"""Mix sources to target weights by allocating a token budget over a hierarchy such as domain, language, source.

Siblings split their parent's budget by weight. A node's shortfall is first redistributed to its siblings;
only their combined shortfall goes to the parent's siblings, and so on up the tree. Each leaf then samples
its documents epoch by epoch, in a seeded order, until its budget is exhausted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import sum_or_zero
from ranktide.llm.common.documents import WORD, row_key, text_or_empty
from ranktide.plans.ordering import (
    with_row_number,
    with_running_totals,
    with_skew_aware_running_totals,
)
from ranktide.plans.scratch import keep
from ranktide.plans.skew import (
    GroupTotals,
    HotKeys,
    find_hot_keys,
    skew_aware_join,
    with_group_totals,
)


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: the ``column`` that names its nodes, and their weights relative to their siblings.

    Unlisted and null names get the ``default`` weight. A weight of 0 excludes the whole subtree.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative"
            )

    def weight(self, name: Column) -> Column:
        """Return an expression that looks up a node's weight by name."""
        cases = (
            F.when(name == key, float(weight)) for key, weight in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(float(self.default)))


@dataclass(frozen=True)
class Mixture:
    """The result of ``mix``. A ``leaf`` is a document's path in the hierarchy, as an array with one name per level.

    ``budgets`` is ``(leaf, docs, tokens, budget)``. ``selection`` is
    ``(doc_id, leaf, epoch, n_tokens, tokens_taken, row_key)``, with one row per selected document and zero-based epoch.
    Only a leaf's last row can have ``tokens_taken < n_tokens``, so that ``tokens_taken`` sums to exactly the budget.
    """

    budgets: DataFrame
    selection: DataFrame


def mix(
    docs: DataFrame,
    levels: Sequence[Level],
    *,
    total_tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: int = 4,
    tokens: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Sample documents up to a token budget, using each document at most ``max_epochs`` times.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus size, capped at the available
    tokens. ``tokens`` gives a document's size and defaults to its word count. Documents of size 0 or null, such as
    null and empty texts, are never selected. All other rows count in full, even with null or duplicate ids, and a
    null name forms its own node. Sampling is deterministic for a given seed on any cluster. Other columns are
    ignored, and empty input returns an empty mixture.
    """
    if not levels or max_epochs < 1 or min(total_tokens or 0, corpus_share) < 0:
        raise ValueError(
            "A mixture needs at least one level, at least one epoch and a budget that is not negative"
        )
    token_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD))
        if tokens is None
        else F.greatest(tokens, F.lit(0))
    )
    leaf = F.array(*(F.col(level.column).cast("string") for level in levels))
    materialized = keep(
        docs.select(
            row_key(),
            leaf.alias("leaf"),
            token_count.cast("bigint").alias("n_tokens"),
            F.monotonically_increasing_id().alias("serial"),
        ),
        tokens=sum_or_zero("n_tokens"),
    )
    non_empty_docs = materialized.frame.filter("n_tokens > 0")
    leaf_totals = GroupTotals(
        non_empty_docs, ["leaf"], "docs", F.sum("n_tokens").alias("tokens")
    )
    total_budget = (
        round(corpus_share * materialized.totals["tokens"])
        if total_tokens is None
        else total_tokens
    )
    allocations = _leaf_budgets(leaf_totals.frame, levels, total_budget, max_epochs)
    budgets = keep(
        leaf_totals.frame.join(allocations, "leaf", "left").fillna(0, ["budget"])
    ).frame
    return Mixture(
        budgets,
        _token_prefixes(
            skew_aware_join(non_empty_docs, budgets, ["leaf"], leaf_totals.hot), seed
        ),
    )


def _leaf_budgets(
    leaves: DataFrame, levels: Sequence[Level], total_budget: int, max_epochs: int
) -> DataFrame:
    """Return ``(leaf, budget)``, allocating top-down and capping each node at its subtree's total token supply."""
    is_included = F.lit(True)
    for depth, level in enumerate(levels):
        is_included &= level.weight(F.col("leaf")[depth]) > 0
    leaf_supply = leaves.filter(is_included).select(
        "leaf", (max_epochs * F.col("tokens")).alias("supply")
    )
    parents, leaf_count = None, leaves.count()
    for depth, level in enumerate(levels):
        nodes = (
            leaf_supply.groupBy(F.slice("leaf", 1, depth + 1).alias("node"))
            .agg(F.sum("supply").alias("supply"))
            .withColumns(
                {
                    "parent": F.slice("node", 1, depth),
                    "weight": level.weight(F.col("node")[depth]),
                }
            )
        )
        children = (
            nodes.withColumn("shared", F.lit(total_budget))
            if parents is None
            else nodes.join(parents, "parent")
        )
        parents = _allocate_sibling_budgets(
            children, find_hot_keys(nodes, ["parent"], leaf_count)
        ).toDF("parent", "shared")
    return parents.toDF("leaf", "budget")


def _allocate_sibling_budgets(nodes: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return ``(node, budget)`` with integer budgets. Children of a parent in ``hot_keys`` are spread across tasks.

    Shares are rounded with the largest remainder method, so the total across siblings is exact.
    """
    shares = with_group_totals(
        _with_fair_shares(nodes, hot_keys),
        ["parent"],
        hot_keys,
        placed=F.sum(F.floor("share")),
    )
    ranked = with_row_number(
        shares, ["parent"], [F.desc(F.col("share") % 1), "node"], hot_keys
    )
    return ranked.selectExpr(
        "node",
        "least(supply, floor(share) + int(position <= shared - placed)) AS budget",
    )


def _with_fair_shares(nodes: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add the weighted max-min fair ``share``: equal tokens per unit of weight, capped at each sibling's supply.

    Siblings saturate in order of supply-to-weight ratio. Each sibling gives a candidate rate per unit of weight,
    assuming that exactly those ranked below it are saturated. The true rate is the maximum of these candidates.
    """
    supply, weight = F.col("supply"), F.col("weight")
    order_by = [F.desc(supply / weight), "node"]
    totals = with_skew_aware_running_totals(
        nodes, ["parent"], order_by, hot_keys, rich_supply=supply, rich_weight=weight
    )
    totals = with_group_totals(totals, ["parent"], hot_keys, all_supply=F.sum(supply))
    remaining_budget = F.col("shared") - (F.col("all_supply") - F.col("rich_supply"))
    rates = with_group_totals(
        totals,
        ["parent"],
        hot_keys,
        per_weight=F.max(remaining_budget / F.col("rich_weight")),
    )
    return rates.withColumn("share", F.least(supply, weight * F.col("per_weight")))


def _token_prefixes(docs: DataFrame, seed: int) -> DataFrame:
    """Select each leaf's documents, epoch by epoch, up to its token budget.

    Full epochs need no ordering. The final partial epoch is range-partitioned, so a large leaf spans many tasks.
    """
    epochs = docs.selectExpr(
        "row_key",
        "leaf",
        "n_tokens",
        "serial",
        "int(budget DIV tokens) AS whole_epochs",
        "budget % tokens AS rest",
    ).withColumn("draw", F.xxhash64(F.lit(seed), "whole_epochs", "row_key"))
    running_totals = with_running_totals(
        epochs, ["leaf"], ["draw", "n_tokens", "serial"], end=F.col("n_tokens")
    )
    last_epoch_tokens = F.least(
        "n_tokens", F.col("rest") - (F.col("end") - F.col("n_tokens"))
    )
    tokens_taken = F.when(
        F.col("epoch") < F.col("whole_epochs"), F.col("n_tokens")
    ).otherwise(last_epoch_tokens)
    return (
        running_totals.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), "whole_epochs"))
        )
        .select(
            "row_key.doc_id",
            "leaf",
            "epoch",
            "n_tokens",
            tokens_taken.alias("tokens_taken"),
            "row_key",
        )
        .filter("tokens_taken > 0")
    )
