"""Column expression helpers shared across operators."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in a mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.zeroifnull(F.sum(value))


def max_or_zero(value: Column | str) -> Column:
    """Return the maximum, or 0 if there are no non-null values."""
    return F.zeroifnull(F.max(value))


def sum_if(condition: Column, column_name: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return sum_or_zero(F.when(condition, F.col(column_name)))


def step_literal(value: float, key: str = "id") -> Column:
    """Build a literal that can change on every iteration without recompilation. ``key`` is any input column.

    ``F.lit`` would be inlined into the generated code, so each iteration would run new classes that the
    JVM has not yet JIT-compiled. An array is passed by reference, so all iterations share one class.
    """
    return F.get(F.array_repeat(F.lit(value), 2), F.isnull(key).cast("int"))


def uniform(seed: int, *inputs: Column | str) -> Column:
    """Hash the inputs to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *inputs), 32) / 2**32
