"""Vectorised word splitting and 64-bit n-gram hashing for text batches, with no per-word Python loop."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ranktide.llm.common.batches import lengths_to_offsets, offsets_to_parent_indices

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` is the ``vocabulary`` entries at ``indices[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string. Hashes are stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with one more element."""
    return (hashes ^ (hashes >> np.uint64(29))) * _MULTIPLIER + next_values.astype(
        np.uint64, copy=False
    )


def ngram_hashes(
    tokens: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and hashes of each text's n-grams. Texts under ``n`` tokens yield one, or none if empty."""
    lengths = np.diff(offsets)
    ngram_counts = np.maximum(lengths - (n - 1), lengths > 0)
    # Zero-pad each text so its sliding windows do not overlap the next text.
    window_hashes = padded = np.insert(tokens, np.repeat(offsets[1:], n - 1), 0)
    for shift in range(1, n):
        window_hashes = combine_hashes(window_hashes[:-1], padded[shift:])
    ngram_offsets = lengths_to_offsets(ngram_counts)
    skip_counts = (
        offsets[:-1] + np.arange(len(ngram_counts)) * (n - 1) - ngram_offsets[:-1]
    )
    return (
        ngram_offsets,
        window_hashes[
            np.arange(ngram_offsets[-1])
            + skip_counts[offsets_to_parent_indices(ngram_offsets)]
        ],
    )
