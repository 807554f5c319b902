"""Skew-aware joins for data where a single key accounts for a large share of the rows.

Sums and counts need no skew handling because Spark partially aggregates them before the shuffle. A join
sends every row of a key to one task, and adaptive query execution (AQE) splits that task only for some
plan shapes. Hot keys are therefore detected first, and their rows use a broadcast join to avoid the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranktide.functions.columns import alias_columns, max_or_zero
from ranktide.plans.scratch import keep

HOT_KEY_ROWS_SETTING = "spark.ranktide.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Caps the size of every hot-key broadcast. Keys beyond this limit use the regular shuffle, which is
# safe because each can account for at most 1/4096 of the rows.
MAX_HOT_KEYS = 4096

BLOCK_ROWS = 256


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's most frequent keys. A hash collision only causes a regular key to be treated as hot."""

    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def __or__(self, other: "HotKeys") -> "HotKeys":
        return HotKeys(tuple(sorted({*self.hashes, *other.hashes})))

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.xxhash64(*keys).isin(*self.hashes) if self else F.lit(False)

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with a regular key and rows with a hot key."""
        if not self:
            return df, df.limit(0)
        is_hot = self.holds(keys)
        return df.filter(~is_hot), df.filter(is_hot)


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether ``size``, in bytes, is within the session's auto-broadcast join threshold."""
    return (
        size <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], count_col: str, at_most: int | None = None
) -> HotKeys:
    """Find the hot keys in a table of per-key row counts.

    ``at_most`` is an optional upper bound on the counts. The scan is skipped if it is within the hot-key threshold.
    """
    threshold = hot_key_rows(counts.sparkSession)
    if at_most is not None and at_most <= threshold:
        return HotKeys()
    top_keys = (
        counts.filter(F.col(count_col) > threshold)
        .orderBy(F.desc(count_col))
        .limit(MAX_HOT_KEYS)
    )
    return HotKeys(
        tuple(
            row.key for row in top_keys.select(F.xxhash64(*keys).alias("key")).collect()
        )
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> HotKeys:
    """Find the hot keys in ``rows`` using a single count with map-side aggregation."""
    return find_hot_keys_from_counts(
        rows.groupBy(*keys).count(), keys, "count", at_most
    )


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table, which must have at most one row per join key and matching key types.

    Lookup rows for the hot keys (at most ``MAX_HOT_KEYS``) are broadcast; all other keys use a
    regular join. ``how`` must be an inner join or any kind of left join.
    """
    if not hot_keys:
        return rows.join(lookup, list(on), how)
    regular_rows, hot_rows = hot_keys.split(rows, on)
    _, hot_lookup = hot_keys.split(lookup, on)
    return regular_rows.join(lookup, list(on), how).unionByName(
        hot_rows.join(F.broadcast(hot_lookup), list(on), how)
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys, **aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to its rows. Aggregates for hot keys (at most ``MAX_HOT_KEYS``) are broadcast."""
    regular_rows, hot_rows = hot_keys.split(df, keys)
    window = Window.partitionBy(*keys)
    windowed = regular_rows.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )
    if not hot_keys:
        return windowed
    # Wrap the key in a struct to make the join null-safe.
    materialized = keep(hot_rows).frame.withColumn("_group", F.struct(*keys))
    hot_totals = materialized.groupBy("_group").agg(*alias_columns(aggregates))
    return windowed.unionByName(
        materialized.join(F.broadcast(hot_totals), "_group").drop("_group")
    )


class GroupTotals:
    """Materialized per-group aggregates to join back to the rows, as a skew-safe alternative to a window function."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], size: str, *aggregates: Column
    ) -> None:
        """Aggregate ``rows`` by ``keys``. ``size`` names the output column for each group's row count."""
        self._keys = keys
        self._stored = keep(
            rows.groupBy(*keys).agg(F.count("*").alias(size), *aggregates),
            largest=max_or_zero(size),
        )
        self.frame = self._stored.frame
        self.hot = find_hot_keys_from_counts(
            self.frame, keys, size, self._stored.totals["largest"]
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        """Join each row to its group's aggregates."""
        return skew_aware_join(rows, self.frame, self._keys, self.hot)

    def release(self) -> None:
        """Delete the materialized aggregates."""
        self._stored.release()


def blocked_join(
    left: DataFrame, right: DataFrame, on: str, partitions: int
) -> DataFrame:
    """Run a many-to-many inner join, salting large keys to spread them across tasks. ``left`` is read more than once.

    Each key's left rows are hashed into blocks of about ``BLOCK_ROWS``, and its right rows are replicated to
    every block. The partition count is fixed because the cost depends on the output size, which AQE cannot
    account for.
    """
    join_keys = [on]
    large_keys = keep(
        left.groupBy(on).count().filter(F.col("count") > BLOCK_ROWS),
        largest=max_or_zero("count"),
    )
    if large_keys.totals["largest"]:
        hot_keys = find_hot_keys_from_counts(
            large_keys.frame, join_keys, "count", large_keys.totals["largest"]
        )
        block_counts = large_keys.frame.select(
            on, F.ceil(F.col("count") / BLOCK_ROWS).alias("_blocks")
        )
        salt_count = F.coalesce("_blocks", F.lit(1))
        salt = F.pmod(F.xxhash64(*left.columns), salt_count).alias("_block")
        all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("_block")
        left = skew_aware_join(left, block_counts, join_keys, hot_keys, "left").select(
            *left.columns, salt
        )
        right = skew_aware_join(
            right, block_counts, join_keys, hot_keys, "left"
        ).select(*right.columns, all_salts)
        join_keys = [on, "_block"]
    joined = left.repartition(partitions, *join_keys).join(
        right.repartition(partitions, *join_keys).hint("merge"), join_keys
    )
    return joined.drop("_block")
