"""Pack documents into as few training sequences as possible, splitting only those longer than a sequence.

Spark builds a histogram of piece lengths, ``packing_plan`` turns it into packing patterns, and Spark assigns
each piece to a pattern slot of matching length. Packing is therefore global across the corpus, and no space
is wasted at partition boundaries.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.llm.common.batches import lengths_to_offsets, offsets_to_parent_indices
from ranktide.llm.common.documents import text_or_empty
from ranktide.llm.tokens.encoding import Vocabulary
from ranktide.llm.tokens.packing_plan import Pattern, plan_patterns
from ranktide.llm.tokens.plane_files import ID_TYPE
from ranktide.plans.ordering import with_running_totals
from ranktide.plans.scratch import keep
from ranktide.plans.shipping import ship_package
from ranktide.sources.tables import create_literal_df

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, copies bigint, first_sequence bigint, first_offset bigint"


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize and split documents into ``(doc_id, piece, start, length, ids)``, with ids as little-endian uint32.

    The end-of-document token is always appended, so a null or empty text yields one piece of length 1. A document
    longer than ``capacity`` is split into full-length pieces, with any remainder in the first piece. Rows with null
    or duplicate ids are included. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    ship_package(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets, ids in vocabulary.encode_documents(batches):
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            doc_indices = offsets_to_parent_indices(piece_offsets)
            piece_indices = np.arange(piece_offsets[-1])
            remaining_pieces = piece_offsets[doc_indices + 1] - 1 - piece_indices
            bounds = np.concatenate(
                [[0], offsets[doc_indices + 1] - capacity * remaining_pieces]
            )
            byte_offsets = pa.array(bounds * ID_TYPE.itemsize, pa.int32()).buffers()[1]
            buffers = [
                None,
                byte_offsets,
                pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": (piece_indices - piece_offsets[doc_indices]).astype(
                        np.int32
                    ),
                    "start": bounds[:-1] - offsets[doc_indices],
                    "length": np.diff(bounds),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(piece_indices), buffers
                    ),
                }
            )

    return docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def place_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, a ``piece`` and a ``length`` of 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are assigned in a hash order
    determined by ``seed``. Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved.
    """
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "piece")
    materialized = keep(
        pieces.select(
            "length",
            sort_key.alias("draw"),
            F.monotonically_increasing_id().alias("serial"),
            F.struct("*").alias("row"),
        )
    )
    length_counts = dict(
        materialized.frame.groupBy("length").count().limit(capacity + 1).collect()
    )
    slots = create_literal_df(
        pieces.sparkSession,
        _SLOT_SCHEMA,
        _slots(plan_patterns(length_counts, capacity)),
    )
    ranked = with_running_totals(
        materialized.frame, ["length"], ["draw", "serial"], rank=F.lit(1)
    )
    materialized.release()
    # Safe to broadcast: a plan has only a few slots per possible length, regardless of the number of pieces.
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV copies")
    offset = F.expr("first_offset + (rank - first_rank) % copies * length")
    output_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned.select(output_row.alias("row")).select("row.*")


def _slots(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and length, with the 1-based rank range of its pieces and their start position."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.lengths.items():
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += copies * pattern.sequences
            yield length, first_rank, assigned_counts[
                length
            ] + 1, copies, first_sequence, offset
            offset += copies * length
        first_sequence += pattern.sequences


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into unpadded training sequences, returned as ``(sequence_id, n_tokens, ids, pieces)``.

    ``pieces`` lists ``(offset, length, doc_id, piece)`` in offset order, so a trainer can build its attention mask.
    """
    pieces = keep(
        split_into_pieces(docs, vocabulary, capacity).withColumn(
            "key", F.monotonically_increasing_id()
        )
    ).frame
    placements = place_pieces(pieces.drop("ids"), capacity, seed).join(
        pieces.select("key", "ids"), "key"
    )
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = placements.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate(
            "parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"])
        ).alias("ids"),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )
