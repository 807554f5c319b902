"""Word shingling, MinHash signatures and Jaccard similarity for batches of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ranktide.llm.common.batches import to_list_array, lengths_to_offsets
from ranktide.llm.common.ngrams import (
    combine_hashes,
    hash_strings,
    ngram_hashes,
    split_words,
)

SKETCH_TYPE = "n_shingles bigint, digest binary, half_keys array<bigint>"


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: Jaccard similarity of at least ``percent`` percent over ``width``-word shingles.

    ASCII letters are lowercased first. A text shorter than ``width`` words has one shingle, or none if it has no words.
    Shingles are represented by their 64-bit hashes.
    """

    width: int = 5
    percent: int = 75

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and the sorted, deduplicated shingle hashes of each text."""
        words = split_words(pc.ascii_lower(texts))
        offsets, shingles = ngram_hashes(
            hash_strings(words.vocabulary)[words.indices], words.offsets, self.width
        )
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return lengths_to_offsets(is_first)[offsets], shingles[is_first[:-1]]

    def set_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return the shingle sets as lists of signed 64-bit integers."""
        offsets, shingles = self.sets(texts)
        return to_list_array(offsets, shingles.view(np.int64))

    def linked(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.BooleanArray:
        """Check each pair's exact Jaccard similarity against the threshold. Each distinct text is shingled once."""
        encoded = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
        offsets, shingles = self.sets(encoded.dictionary)
        sets = np.split(shingles, offsets[1:-1])
        sizes = np.diff(offsets)
        left, right = encoded.indices.to_numpy().reshape(2, -1)
        overlap = np.array(
            [
                _intersection_size(sets[a], sets[b])
                for a, b in zip(left, right, strict=True)
            ],
            np.int64,
        )
        return pa.array(
            (overlap > 0)
            & (100 * overlap >= self.percent * (sizes[left] + sizes[right] - overlap))
        )


def _intersection_size(left_shingles: np.ndarray, right_shingles: np.ndarray) -> int:
    merged = np.sort(np.concatenate([left_shingles, right_shingles]))
    return np.count_nonzero(merged[1:] == merged[:-1])


@dataclass(frozen=True)
class TensoredBanding:
    """Tensored LSH banding with two groups of ``half_keys`` keys, each combining ``minhashes`` MinHash values.

    Each (left, right) pair of half keys forms the bucket key of one hash table (Andoni and Indyk, 2006; Christiani,
    2019). The defaults give 576 tables with six values per key from 144 MinHash values, whereas standard banding
    would need 3,456.
    """

    half_keys: int = 24
    minhashes: int = 3
    seed: int = 0

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that two sets collide in no table: by default 4e-6 at 0.75 and 7e-8 at 0.8."""
        side_miss_prob = (1 - jaccard**self.minhashes) ** self.half_keys
        return side_miss_prob * (2 - side_miss_prob)

    def sketch(self, offsets: np.ndarray, shingles: np.ndarray) -> pa.StructArray:
        """Return each set's size, 128-bit digest and half keys (left, then right). Empty sets have no half keys."""
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        values = shingles.astype(np.uint32)
        shape = (2, 2 * self.half_keys, self.minhashes)
        multipliers, increments = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype=np.uint32
        )
        keys = np.empty((len(starts), 2 * self.half_keys), np.uint64)
        for key_idx in range(2 * self.half_keys):
            key = np.full(len(starts), key_idx + 1, np.uint64)
            for multiplier, increment in zip(
                multipliers[key_idx] | 1, increments[key_idx], strict=True
            ):
                key = combine_hashes(
                    key, np.minimum.reduceat(values * multiplier + increment, starts)
                )
            keys[:, key_idx] = key
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        half_keys = to_list_array(
            lengths_to_offsets((sizes > 0) * keys.shape[1]), keys.view(np.int64).ravel()
        )
        return pa.StructArray.from_arrays(
            [sizes, pa.array(digests, pa.binary()), half_keys],
            ["n_shingles", "digest", "half_keys"],
        )
