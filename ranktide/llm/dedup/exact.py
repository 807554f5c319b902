"""Exact duplicate detection using chunk signatures: the ordered ids of each text's content-defined chunks.

Full documents are never shuffled. Each task shuffles its distinct chunks once to check for hash
collisions; later stages shuffle only about eight bytes per chunk.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.llm.common.documents import bind, row_key, text_or_empty
from ranktide.plans.scratch import keep, materialize_with_shuffle_cleanup
from ranktide.plans.skew import GroupTotals

# Matches a sentence or line including its terminator, or the next 256 characters of a longer one.
_SEGMENT = r"(?s)[^.\n。]{0,255}."


@dataclass(frozen=True)
class Chunking:
    """Ends a chunk after a segment whose hash is divisible by ``mean_segments``, or after ``max_segments`` segments.

    Boundaries depend on local content rather than position, so an edit affects only nearby chunks.
    Chunk ids are based on a ``hash_bits``-bit hash; using fewer bits affects performance, never correctness.
    """

    mean_segments: int = 16
    max_segments: int = 128
    hash_bits: int = 64

    def chunks(self, text: Column) -> Column:
        """Split the text into chunks that concatenate to the original."""
        return bind(
            F.regexp_extract_all(text, F.lit(_SEGMENT), 0), self._joined_segments
        )

    def hash(self, chunk: Column) -> Column:
        """Compute the hash component of a chunk id."""
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - self.hash_bits)

    def _joined_segments(self, segments: Column) -> Column:
        def get_boundary(segment: Column, index: Column) -> Column:
            return F.when(
                (F.xxhash64(segment) % self.mean_segments == 0)
                | (index + 1 == F.size(segments)),
                index + 1,
            )

        def split_range(start: Column, end: Column) -> Column:
            def build_chunk(offset: Column) -> Column:
                return F.array_join(
                    F.slice(
                        segments,
                        offset + 1,
                        F.least(end - offset, F.lit(self.max_segments)),
                    ),
                    "",
                )

            return F.transform(
                F.sequence(start, end - 1, F.lit(self.max_segments)), build_chunk
            )

        def split_at_boundaries(boundaries: Column) -> Column:
            nested_chunks = F.transform(
                boundaries,
                lambda end, index: split_range(
                    F.zeroifnull(F.get(boundaries, index - 1)), end
                ),
            )
            return F.flatten(nested_chunks)

        return bind(
            F.array_compact(F.transform(segments, get_boundary)), split_at_boundaries
        )


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def find_exact_duplicates(
    docs: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256, row_key)`` for every input row.

    Texts are duplicates if they are identical after ASCII lowercasing; null and empty texts form one group.
    The row with the largest id is kept, with null ids sorting lowest. Rows with the same id and text all
    count towards ``group_size`` and get the same ``kept`` flag; ``select_documents`` deduplicates them.
    ``text_sha256`` is the digest of the normalised text and is not used for matching. Texts are compared in
    full regardless of length, other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(row_key(), ascii_lower(text_or_empty()).alias("text"))
    signatures = keep(_chunk_signatures(texts, chunking)).frame
    groups = GroupTotals(
        signatures,
        ["hashes", "variants"],
        "group_size",
        F.max("row_key").alias("keeper"),
    )
    return groups.attach(signatures).selectExpr(
        "row_key.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row_key = keeper AS kept",
        "text_sha256",
        "row_key",
    )


def _chunk_signatures(texts: DataFrame, chunking: Chunking) -> DataFrame:
    """Compute each text's signature: its chunk ``hashes``, plus ``variants`` to disambiguate hash collisions."""
    chunks = chunking.chunks(F.col("text"))
    hashed = texts.select(
        "row_key",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks, chunking.hash).alias("hashes"),
    )
    # Use an outer explode: an inner one would make Spark chunk every text a second time to filter out empty arrays.
    exploded_chunks = texts.select(
        "row_key", F.posexplode_outer(chunks).alias("position", "chunk")
    )
    exploded_chunks = exploded_chunks.withColumn("hash", chunking.hash(F.col("chunk")))
    collisions = materialize_with_shuffle_cleanup(
        _colliding_chunks(exploded_chunks), count=F.count("*")
    )
    if not collisions.totals["count"]:
        return hashed.withColumn("variants", F.array().cast("array<int>"))
    variants = (
        exploded_chunks.join(collisions.frame, ["hash", "chunk"])
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "variant"))).alias(
                "variants"
            )
        )
    )
    return hashed.join(variants, "row_key", "left").withColumn(
        "variants", F.coalesce("variants", F.array())
    )


def _colliding_chunks(exploded_chunks: DataFrame) -> DataFrame:
    """Return ``(hash, chunk, variant)`` for distinct chunks that share a hash, excluding the first per hash."""
    collisions = (
        exploded_chunks.groupBy("hash")
        .agg(F.collect_set("chunk").alias("chunks"))
        .filter(F.size("chunks") > 1)
    )
    variants = collisions.select(
        "hash", F.posexplode(F.sort_array("chunks")).alias("variant", "chunk")
    )
    return variants.filter("variant > 0")
