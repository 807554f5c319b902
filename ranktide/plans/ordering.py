"""Row numbers, running totals and top-N, without sorting a whole table or hot group in one task."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranktide.plans.scratch import keep
from ranktide.plans.skew import HotKeys

Order = Sequence[Column | str]


def with_running_totals(
    frame: DataFrame, group_by: Sequence[str], order_by: Order, **measures: Column
) -> DataFrame:
    """Add a per-group cumulative sum column for each entry in ``measures``, including the current row.

    Rows are range-partitioned by ``group_by`` and ``order_by``, then summed within each partition. A group
    that crosses a partition boundary adds its total from earlier partitions as an offset. There is at most
    one offset row per boundary, so the offset table is bounded by the number of shuffle partitions.
    """
    # Range boundaries are sampled, so materialize the result to avoid resampling on each read.
    partitioned = keep(
        frame.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    ).frame
    # Identifies a group's rows within one partition. Using a struct makes the join null-safe.
    join_key = F.struct(*group_by, "_range").alias("_stretch")
    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*group_by, "_range")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            join_key,
            F.count("*").over(offset_window).alias("_earlier_ranges"),
            *(
                F.sum(name).over(offset_window).alias(f"_carried_{name}")
                for name in measures
            ),
        )
        .filter("_earlier_ranges > 0")
    )
    running_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (F.zeroifnull(f"_carried_{name}") + F.sum(measure).over(running_window)).alias(
            name
        )
        for name, measure in measures.items()
    ]
    return (
        partitioned.select("*", join_key)
        .join(F.broadcast(offsets), "_stretch", "left")
        .select(*frame.columns, *totals)
    )


def with_skew_aware_running_totals(
    frame: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    hot_keys: HotKeys,
    **measures: Column,
) -> DataFrame:
    """Like ``with_running_totals``, but range-partition only hot groups, so the others need no extra job."""
    regular_rows, hot_rows = hot_keys.split(frame, group_by)
    running_window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    regular_totals = regular_rows.withColumns(
        {
            name: F.sum(measure).over(running_window)
            for name, measure in measures.items()
        }
    )
    return (
        regular_totals.unionByName(
            with_running_totals(hot_rows, group_by, order_by, **measures)
        )
        if hot_keys
        else regular_totals
    )


def with_row_number(
    frame: DataFrame, group_by: Sequence[str], order_by: Order, hot_keys: HotKeys
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group. Hot groups are split across tasks."""
    regular_rows, hot_rows = hot_keys.split(frame, group_by)
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    regular_numbered = regular_rows.withColumn("position", row_number.cast("bigint"))
    if not hot_keys:
        return regular_numbered
    # A unique tiebreaker lets range partitioning split rows with equal sort keys.
    with_tiebreaker = keep(
        hot_rows.withColumn("_serial", F.monotonically_increasing_id())
    )
    hot_numbered = with_running_totals(
        with_tiebreaker.frame, group_by, [*order_by, "_serial"], position=F.lit(1)
    )
    with_tiebreaker.release()
    return regular_numbered.unionByName(hot_numbered.drop("_serial"))


def top_n_per_group(
    frame: DataFrame, group_by: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a hot group shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return frame.withColumn("place", row_number).filter(F.col("place") <= n)


def split_into_batches(
    frame: DataFrame, split_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``frame`` into roughly equal batches by quantiles of ``split_col``, which must be numeric and non-null."""
    probabilities = [index / num_batches for index in range(num_batches + 1)]
    quantiles = (
        frame.select(F.percentile_approx(split_col, probabilities, 100)).first()[0]
        or []
    )
    above_bounds = [
        F.lit(True),
        *(split_col > bound for bound in quantiles[1:-1]),
        F.lit(False),
    ]
    return [
        frame.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(above_bounds)
    ]
