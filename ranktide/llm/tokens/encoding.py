"""Text tokenization using the ``tokenizers`` library."""

import functools
import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from ranktide.llm.common.batches import (
    to_list_array,
    from_list_array,
    split_texts,
    lengths_to_offsets,
    slices,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Limits for each Python worker's token id cache: maximum number of words and maximum word length in bytes.
CACHED_WORDS = 500_000
CACHED_WORD_BYTES = 48

_ENCODING_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 512


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, which is serialized with each task, and the end-of-document token id."""

    name: str
    definition: str = field(repr=False)
    end_id: int = 0

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 0) -> Self:
        """Load a local tokenizer file, defaulting to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        return cls(file.stem, file.read_text(encoding="utf-8"), end_id)

    @property
    def version(self) -> str:
        """The name plus a hash of the definition, so editing the file changes the version."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and uint32 token ids of ``texts``, without truncating or adding special tokens."""
        return _get_encoder(self.definition).encode(texts)

    def encode_documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield ``(rows, offsets, ids)`` per size-limited slice, appending ``end_id`` to each encoded ``text``."""
        for batch in batches:
            for row_slice in slices(batch["text"], size=_ENCODING_SLICE_BYTES):
                offsets, ids = self.encode(batch["text"][row_slice])
                yield batch[row_slice], offsets + np.arange(len(offsets)), np.insert(
                    ids, offsets[1:], self.end_id
                )


class _TextEncoder:
    """Fallback encoder that passes each full text to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return from_list_array(pa.array(ids, pa.list_(pa.uint32())))


class _WordEncoder:
    """Encoder that caches token ids per distinct word. Same output as ``_TextEncoder``, but several times faster.

    A byte-level tokenizer never merges across the boundary between a visible character and a following space, so
    it is safe to split texts there.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        vocab = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int32)
        self._token_bytes[list(vocab.values())] = [len(token) for token in vocab]
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0)

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether this is a plain byte-level BPE tokenizer whose tokens reproduce the input bytes exactly."""
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                tokenizer.token_to_id(byte) is not None
                for byte in pre_tokenizer.alphabet()
            )
            and all(
                token.content.isascii()
                and " " not in token.content
                and not (token.lstrip or token.rstrip)
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_texts(texts, _word_end_mask)
        n_cached = len(self._words)
        # Dictionary encoding preserves first-seen order, so cached words keep their indices.
        encoded = pa.concat_arrays([self._words, words.values]).dictionary_encode()
        word_indices = encoded.indices[n_cached:]
        ids_by_word = pa.concat_arrays(
            [self._ids, self._tokenize(encoded.dictionary[n_cached:])]
        )
        self._remember(
            encoded.dictionary,
            ids_by_word,
            np.bincount(word_indices.to_numpy(), minlength=len(ids_by_word)),
        )
        word_offsets, ids = from_list_array(ids_by_word.take(word_indices))
        return word_offsets[words.offsets.to_numpy()], ids

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0]
            for batch in batched(words.to_numpy(False), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return to_list_array(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                lengths_to_offsets(_byte_lengths(words)),
            ),
            ids,
        )

    def _remember(self, words: pa.Array, ids: pa.ListArray, counts: np.ndarray) -> None:
        counts = counts.astype(float)
        # Decay earlier counts so the cache adapts when the input language changes.
        counts[: len(self._uses)] += 0.98 * self._uses
        keep_indices = np.flatnonzero(_byte_lengths(words) <= CACHED_WORD_BYTES)
        if len(keep_indices) > CACHED_WORDS:
            keep_indices = np.sort(
                keep_indices[
                    np.argpartition(-counts[keep_indices], CACHED_WORDS)[:CACHED_WORDS]
                ]
            )
        self._words, self._ids, self._uses = (
            words.take(keep_indices),
            ids.take(keep_indices),
            counts[keep_indices],
        )


def _byte_lengths(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy()


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark visible characters followed by a space: printable ASCII, or the whitespace-free range U+00C0 to U+07FF."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return is_visible[:-1] & (data[1:] == 0x20)


@functools.lru_cache(maxsize=2)
def _get_encoder(definition: str) -> _TextEncoder | _WordEncoder:
    # Disable tokenizer threads by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _WordEncoder(tokenizer)
        if _WordEncoder.suits(tokenizer)
        else _TextEncoder(tokenizer)
    )
