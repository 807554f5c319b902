"""Positions within a rank vector, and comparisons between runs given as ``(run_date, id, rank)``."""

import itertools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranktide.functions.columns import sum_or_zero
from ranktide.plans.ordering import with_running_totals, top_n_per_group
from ranktide.plans.scratch import keep
from ranktide.plans.skew import GroupTotals, skew_aware_join


def get_top_pages(ranks: DataFrame, details: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` highest-ranked pages with their ``place``, left-joined to ``details``."""
    sort_order = [F.desc("rank"), "id"]
    top_pages = keep(
        ranks.orderBy(*sort_order)
        .limit(count)
        .withColumn("place", F.row_number().over(Window.orderBy(*sort_order)))
    )
    return top_pages.frame.join(
        details.join(F.broadcast(top_pages.frame), "id", "left_semi"), "id", "left"
    )


def estimate_rank_quantiles(
    runs: DataFrame, per_milles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate rank quantiles per run, with a position error of at most ``1 / accuracy`` of the run's id count."""
    estimates = F.percentile_approx(
        "rank", [per_mille / 1000 for per_mille in per_milles], accuracy
    )
    quantiles = F.explode(
        F.map_from_arrays(F.lit(list(per_milles)), "estimates")
    ).alias("per_mille", "rank_estimate")
    return (
        runs.groupBy("run_date")
        .agg(F.count("*").alias("id_count"), estimates.alias("estimates"))
        .select("run_date", "id_count", quantiles)
        .select("run_date", "per_mille", "id_count", "rank_estimate")
    )


def with_rank_positions(
    ranks: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add the position (``place``), tie count (``tied``) and cumulative rank (``mass``) within each group.

    Ties are aggregated before sorting, because all pages without in-links share one rank.
    """
    keys = [*partition_by, "rank"]
    tie_count = F.col("tied")
    tie_groups = GroupTotals(ranks, keys, "tied")
    running_totals = with_running_totals(
        tie_groups.frame,
        partition_by,
        [F.desc("rank")],
        through=tie_count,
        mass=tie_count * F.col("rank"),
    )
    tie_groups.release()
    positions = running_totals.select(
        *keys, (F.col("through") - tie_count + 1).alias("place"), tie_count, "mass"
    )
    return skew_aware_join(ranks, positions, keys, tie_groups.hot)


def compute_standings(ranks: DataFrame) -> DataFrame:
    """Compute each page's position, percentile and the share of total rank held by pages ranked at least as high."""
    page_count, total_rank = ranks.agg(F.count("*"), sum_or_zero("rank")).first()
    return with_rank_positions(ranks).select(
        "id",
        "rank",
        "place",
        (100.0 * (page_count - F.col("place") + 1) / page_count).alias("percentile"),
        F.try_divide("mass", F.lit(total_rank)).alias("mass_at_or_above"),
    )


def _get_run_dates(runs: DataFrame) -> list[date]:
    return sorted(row.run_date for row in runs.select("run_date").distinct().collect())


def _value_where(condition: Column, value: Column) -> Column:
    """Return ``value`` from the single row in the group that matches ``condition``, or null if none does."""
    return F.max(F.when(condition, value))


def compute_rank_changes(runs: DataFrame) -> DataFrame:
    """Compare each page's rank and position between the two latest runs. Return no rows with fewer than two runs."""
    dates = _get_run_dates(runs)
    old_date, new_date = dates[-2:] if len(dates) >= 2 else (None, None)
    is_old = F.col("run_date") == F.lit(old_date)
    is_new = F.col("run_date") == F.lit(new_date)
    old_position = F.col("old_place")
    new_position = F.col("new_place")
    movement = (
        F.when(old_position.isNull(), "new")
        .when(new_position.isNull(), "gone")
        .when(new_position < old_position, "up")
        .when(new_position > old_position, "down")
        .otherwise("same")
    )
    return (
        with_rank_positions(runs.filter(is_old | is_new), ["run_date"])
        .groupBy("id")
        .agg(
            _value_where(is_old, F.col("rank")).alias("old_rank"),
            _value_where(is_new, F.col("rank")).alias("new_rank"),
            _value_where(is_old, F.col("place")).alias("old_place"),
            _value_where(is_new, F.col("place")).alias("new_place"),
        )
        .withColumn("movement", movement)
    )


def compare_runs(runs: DataFrame, top: int = 100) -> DataFrame:
    """Compute the common id count, L1 distance, Spearman correlation and top-N overlap for each pair of runs.

    The correlation is null with fewer than two common ids, and when either run gives them all the same rank.
    """
    pair_keys = ["earlier_run", "later_run"]
    in_both = F.isnotnull("earlier") & F.isnotnull("later")
    paired_ranks = keep(_join_run_pairs(runs, top)).frame
    distances = paired_ranks.groupBy(*pair_keys).agg(
        F.count_if(in_both).alias("common_ids"),
        F.sum(F.abs(F.zeroifnull("earlier") - F.zeroifnull("later"))).alias(
            "l1_distance"
        ),
        F.count_if("leads_both").cast("int").alias("top_overlap"),
    )
    common_ranks = paired_ranks.filter(in_both).selectExpr(
        *pair_keys, "id", "stack(2, false, earlier, true, later) AS (is_later, rank)"
    )
    average_position = F.col("place") + (F.col("tied") - 1) / 2
    is_later = F.col("is_later")
    # The standard deviation of a constant is not exactly 0 once partial aggregates have been merged.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    spearman = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    correlations = (
        with_rank_positions(common_ranks, [*pair_keys, "is_later"])
        .groupBy(*pair_keys, "id")
        .agg(
            _value_where(~is_later, average_position).alias("x"),
            _value_where(is_later, average_position).alias("y"),
        )
        .groupBy(*pair_keys)
        .agg(F.when(both_vary, spearman).alias("spearman"))
    )
    return distances.join(correlations, pair_keys, "left").select(
        *pair_keys, "common_ids", "l1_distance", "spearman", "top_overlap"
    )


def _join_run_pairs(runs: DataFrame, top: int) -> DataFrame:
    """Return one row per run pair and id in either run, with both ranks and whether it is in the top N of both."""
    run_pairs = [
        F.struct(F.lit(first), F.lit(second))
        for first, second in itertools.combinations(_get_run_dates(runs), 2)
    ]
    earlier_run = F.col("earlier_run")
    later_run = F.col("later_run")
    top_pages = top_n_per_group(runs, ["run_date"], [F.desc("rank"), "id"], top)
    return (
        runs.groupBy("id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("run_date", "rank"))).alias(
                "ranks"
            )
        )
        .join(
            top_pages.groupBy("id").agg(F.collect_list("run_date").alias("leads")),
            "id",
            "left",
        )
        .select(
            "*",
            F.inline(
                F.array(*run_pairs).cast(
                    "array<struct<earlier_run: date, later_run: date>>"
                )
            ),
        )
        .select(
            earlier_run,
            later_run,
            "id",
            F.try_element_at("ranks", earlier_run).alias("earlier"),
            F.try_element_at("ranks", later_run).alias("later"),
            (
                F.array_contains("leads", earlier_run)
                & F.array_contains("leads", later_run)
            ).alias("leads_both"),
        )
        .filter("earlier IS NOT NULL OR later IS NOT NULL")
    )
