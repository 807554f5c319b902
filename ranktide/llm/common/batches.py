"""Helpers for applying vectorised functions to text in batches of a few megabytes to bound task memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ranktide.plans.shipping import ship_package

SLICE_BYTES = 2 << 20


def slices(*columns: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``size`` bytes of text each. Individual texts are never split."""
    batch_ids = (
        np.cumsum(
            sum(
                pc.binary_length(column).to_numpy().astype(np.int64)
                for column in columns
            )
        )
        // size
    )
    boundaries = (np.flatnonzero(np.diff(batch_ids)) + 1).tolist()
    yield from (
        slice(start, stop) for start, stop in pairwise([0, *boundaries, len(batch_ids)])
    )
    # Workers are reused across tasks, and Arrow's allocator would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def apply_to_texts(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str, *texts: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF returning ``return_type``. The text columns must not contain nulls."""
    ship_package(spark)

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in slices(*columns)
            ]
        )

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each pushed-down filter.
    return F.arrow_udf(apply_in_batches, return_type).asNondeterministic()(*texts)


def split_texts(
    texts: pa.Array, boundary_func: Callable[[np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Split each text into non-empty substrings that concatenate to the original, without copying.

    ``boundary_func`` takes the UTF-8 bytes of all texts and flags, for each byte but the last, whether to split after it.
    """
    texts = texts.cast(pa.string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_func(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    substrings = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return to_list_array(np.searchsorted(boundaries, offsets), substrings)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat values of a numeric list array. Inverse of ``to_list_array``."""
    return (
        lengths_to_offsets(list_array.value_lengths().to_numpy()),
        list_array.flatten().to_numpy(),
    )


def distinct_lists(
    parent_indices: np.ndarray, values: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Return the sorted distinct values for each parent index below ``num_lists``. Values must be in [0, 2**31)."""
    keys = np.sort(parent_indices.astype(np.int64) << 31 | values.astype(np.int64))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return to_list_array(
        np.searchsorted(keys, np.arange(num_lists + 1) << 31),
        (keys & (2**31 - 1)).astype(np.int32),
    )
