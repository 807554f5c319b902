"""Tests for tokenization, the byte/bit-plane file format for token IDs, and the token store."""

import io
import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from ranktide.llm.queries import stored_token_ids
from ranktide.llm.tokens import encoding
from ranktide.llm.tokens.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from ranktide.llm.tokens.store import (
    read_token_index,
    read_token_store,
    write_token_store,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

FRAGMENTS = [*"ab é1.'s\n\t \u0085 😀中\x00\x1c", " ", "  ", "'ll", "<|endoftext|>"]


def encode_texts(vocabulary, texts):
    offsets, ids = vocabulary.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(vocabulary, ids_of, texts):
    assert encode_texts(vocabulary, texts) == [ids_of(text)[:-1] for text in texts]


def test_word_cache_stays_bounded_and_returns_correct_ids(
    vocabulary, ids_of, monkeypatch
):
    monkeypatch.setattr(encoding, "CACHED_WORDS", 50)
    for seed in range(3):
        assert encode_texts(vocabulary, [prose(seed, 400)]) == [
            ids_of(prose(seed, 400))[:-1]
        ]
        assert len(encoding._get_encoder(vocabulary.definition)._words) == 50


def test_tokenizer_with_normalizer_encodes_whole_texts():
    normalizing_vocabulary = encoding.Vocabulary.load(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    texts = ["", "Hello,  WORLD é"]
    tokenizer = Tokenizer.from_str(normalizing_vocabulary.definition)
    assert encode_texts(normalizing_vocabulary, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def build_plane_file(ids, layout):
    stream = io.BytesIO()
    writer = PlaneWriter(stream, layout)
    for chunk in np.array_split(ids, 3):
        writer.append(chunk)
    writer.finish()
    return stream


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("count", [0, 1, 37, 74, 1000])
def test_plane_file_supports_arbitrary_range_reads(plane_bits, count):
    ids = np.random.default_rng(count).integers(2**32, size=count, dtype=np.uint32)
    reader = PlaneReader(build_plane_file(ids, PlaneLayout(37, plane_bits)))
    rng = random.Random(0)
    for start, stop in [
        (0, count),
        *(sorted(rng.choices(range(count + 1), k=2)) for _ in range(30)),
    ]:
        assert reader.read(start, stop - start).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.read(count, 1)


def test_each_plane_holds_one_byte_or_bit_of_every_id():
    ids = np.array([0x0201, 0x0403, 0x0500], np.uint32)
    assert PlaneLayout().to_planes(ids).tolist() == [
        [1, 3, 0],
        [2, 4, 5],
        [0, 0, 0],
        [0, 0, 0],
    ]
    assert PlaneLayout(plane_bits=1).to_planes(ids)[:2].tolist() == [[0b011], [0b010]]


def test_rejects_truncated_and_corrupted_files():
    content = build_plane_file(
        np.arange(5000, dtype=np.uint32), PlaneLayout()
    ).getvalue()
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(io.BytesIO(content[:-3]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(io.BytesIO(content[:40] + b"\xff" + content[41:])).read(0, 1)


def read_stored_documents(spark, store_dir, index_df=None):
    rows = collect_sorted_rows(
        read_token_store(spark, store_dir, index_df), "start", "doc_id", "ids"
    )
    return [
        (start, doc_id, np.frombuffer(ids, "<u4").tolist())
        for start, doc_id, ids in rows
    ]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, vocabulary, ids_of, tmp_path):
    store_dir = str(tmp_path / "a store%20ü")
    write_token_store(
        documents(spark, EDGE_CASE_ROWS),
        store_dir,
        vocabulary,
        PlaneLayout(1000, plane_bits=1),
    )
    starts, doc_ids, ids = zip(*read_stored_documents(spark, store_dir), strict=True)
    assert list(doc_ids) == [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    assert sorted(zip(map(str, doc_ids), ids)) == sorted(
        (str(row[0]), ids_of(row[1])) for row in EDGE_CASE_ROWS
    )
    assert list(starts) == [0, *accumulate(map(len, ids))][:-1]
    ((_, _, selected_token_ids),) = read_stored_documents(
        spark, store_dir, read_token_index(spark, store_dir).filter("doc_id = 8")
    )
    assert selected_token_ids == ids_of(EDGE_CASE_ROWS[8][1])


def test_large_partition_rolls_over_into_multiple_shards(
    spark, vocabulary, ids_of, tmp_path
):
    session = spark.newSession()
    text = prose(0, 100_000)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    write_token_store(
        documents(session, enumerate([text] * 9)),
        str(tmp_path),
        vocabulary,
        shard_ids=1,
    )
    assert len(list(tmp_path.glob("shards/*.planes"))) > 1
    ids = ids_of(text)
    assert read_stored_documents(spark, str(tmp_path)) == [
        (doc_id * len(ids), doc_id, ids) for doc_id in range(9)
    ]


def test_shards_from_failed_task_attempts_are_not_indexed(
    spark, vocabulary, ids_of, tmp_path
):
    class FlakyVocabulary(encoding.Vocabulary):
        def encode_documents(self, batches):
            yield from encoding.Vocabulary.encode_documents(self, batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost the executor")

    write_token_store(
        documents(spark, [(1, "a b"), (2, "c")]),
        str(tmp_path),
        FlakyVocabulary("", vocabulary.definition),
    )
    indexed_shards = set(
        collect_sorted_rows(read_token_index(spark, str(tmp_path)), "shard")
    )
    assert len(list(tmp_path.glob("shards/*"))) == 2 * len(indexed_shards)
    assert read_stored_documents(spark, str(tmp_path)) == [
        (0, 1, ids_of("a b")),
        (3, 2, ids_of("c")),
    ]


def test_second_write_replaces_store_contents(spark, vocabulary, tmp_path):
    write_token_store(documents(spark, [(1, None)]), str(tmp_path), vocabulary)
    assert read_stored_documents(spark, str(tmp_path)) == [(0, 1, [0])]
    write_token_store(documents(spark), str(tmp_path), vocabulary)
    assert read_stored_documents(spark, str(tmp_path)) == []


def test_sample_corpus_round_trips(spark, sample_dir, sample_texts, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(stored_token_ids(spark, sample_dir)) == expected
