"""Near-duplicate detection using MinHash LSH with tensored banding, verified on full shingle sets.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH key form a bucket.
Buckets are never expanded into all pairs: each member is first compared with the bucket's representative,
which resolves duplicate clusters of any size in linear time. Buckets that still span multiple components
then go through an exact prefix filter, so no match within a bucket is missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.llm.common.batches import apply_to_texts
from ranktide.llm.common.documents import with_row_key, row_key, text_or_empty
from ranktide.llm.dedup.components import find_component_roots
from ranktide.llm.dedup.prefix_filter import find_candidate_pairs, filter_duplicate_keys
from ranktide.llm.dedup.shingles import SKETCH_TYPE, Similarity, TensoredBanding
from ranktide.plans.scratch import (
    MaterializedTable,
    keep,
    materialize_with_shuffle_cleanup,
)
from ranktide.plans.skew import GroupTotals, find_hot_keys, skew_aware_join


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    banding: TensoredBanding = TensoredBanding(),
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept, row_key)`` for every input row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``. Documents with
    no words or null text never match. Null ids sort lowest. Rows with the same id and text get the same
    ``kept`` flag; ``select_documents`` deduplicates them. Texts are compared in full regardless of length,
    other columns are ignored, and empty input produces an empty result.
    """
    sketch = apply_to_texts(
        docs.sparkSession,
        lambda texts: banding.sketch(*similarity.sets(texts)),
        SKETCH_TYPE,
        text_or_empty(),
    )
    keyed_sketches = docs.select(row_key(), sketch.alias("sketch"))
    sketches = keep(
        keyed_sketches.select(
            "row_key", "sketch.*", F.monotonically_increasing_id().alias("serial")
        )
    ).frame
    non_empty = sketches.filter("n_shingles > 0")
    nodes = GroupTotals(
        non_empty,
        ["digest"],
        "copies",
        F.min("serial").alias("node"),
        F.min("row_key").alias("first"),
    )
    half_keys = non_empty.selectExpr("serial AS node", "half_keys").join(
        nodes.frame, "node", "left_semi"
    )
    roots = _cluster_nodes(
        docs,
        nodes.frame,
        _build_lsh_buckets(materialize_with_shuffle_cleanup(half_keys).frame, banding),
        similarity,
    )

    nodes_with_root = keep(_with_root(nodes.frame, roots)).frame
    components = GroupTotals(
        nodes_with_root, ["root"], "nodes", F.min("first").alias("keeper")
    )
    canonical_keys = keep(
        components.attach(nodes_with_root).select("digest", "keeper")
    ).frame
    assignments = skew_aware_join(
        non_empty, canonical_keys, ["digest"], nodes.hot
    ).unionByName(
        sketches.filter("n_shingles = 0").withColumn("keeper", F.col("row_key"))
    )
    return assignments.selectExpr(
        "row_key.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "row_key = keeper AS kept",
        "row_key",
    )


def _build_lsh_buckets(sketches: DataFrame, banding: TensoredBanding) -> DataFrame:
    """Return ``(bucket, node, hub)`` for non-hub members. A bucket's ``hub`` has the most frequent half keys.

    A half key unique to one node cannot be part of a shared LSH key, so keys are built from shared half keys
    only. Each is relabelled with the smallest node that has it. This never splits a bucket, and merges the
    hundreds of redundant buckets that a single duplicate cluster would otherwise produce.
    """
    half_keys = sketches.select(
        "node", F.posexplode("half_keys").alias("number", "half_key")
    )
    shared_keys = filter_duplicate_keys(
        half_keys, "half_key", F.min("node").alias("name")
    )
    is_left = F.col("number") < banding.half_keys
    keys_by_node = shared_keys.groupBy("node").agg(
        F.sum("frequency").alias("typicality"),
        F.collect_set(F.when(is_left, F.col("name"))).alias("left"),
        F.collect_set(F.when(~is_left, F.col("name"))).alias("right"),
    )
    lsh_keys = F.transform(
        "left", lambda left: F.transform("right", lambda right: F.xxhash64(left, right))
    )
    bucket = F.explode(F.flatten(lsh_keys)).alias("bucket")
    members = materialize_with_shuffle_cleanup(
        keys_by_node.select("node", "typicality", bucket)
    ).frame
    hub = F.max(F.struct("typicality", "node"))["node"]
    non_hub_members = filter_duplicate_keys(members, "bucket", hub.alias("hub")).filter(
        "node <> hub"
    )
    return materialize_with_shuffle_cleanup(
        non_hub_members.select("bucket", "node", "hub")
    ).frame


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, buckets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``(node, root)`` for the nodes connected to a smaller node through verified matches."""
    hub_pairs = keep(
        buckets.selectExpr("node", "hub AS other").distinct(), count=F.count("*")
    )
    paired_nodes = hub_pairs.frame.selectExpr(
        "explode(array(node, other)) AS node"
    ).distinct()
    candidates = nodes.join(paired_nodes, "node", "left_semi")
    texts = materialize_with_shuffle_cleanup(
        with_row_key(docs.select("doc_id", text_or_empty().alias("text")))
        .select("row_key", "row.text")
        .join(candidates.selectExpr("first AS row_key", "node"), "row_key")
        .dropDuplicates(["row_key"])
        .select("node", "text")
    ).frame
    roots = find_component_roots(_verify_pairs(hub_pairs, texts, similarity))

    shingles = apply_to_texts(
        docs.sparkSession, similarity.set_lists, "array<bigint>", F.col("text")
    )
    unresolved = keep(
        texts.join(_unresolved_bucket_members(buckets, roots), "node").select(
            "node", "root", shingles.alias("shingles")
        ),
        count=F.count("*"),
    )
    if not unresolved.totals["count"]:
        return roots
    prefix_pairs = keep(
        find_candidate_pairs(unresolved.frame, similarity.percent), count=F.count("*")
    )
    return find_component_roots(
        roots.union(_verify_pairs(prefix_pairs, texts, similarity))
    )


def _verify_pairs(
    pairs: MaterializedTable, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``(node, other)`` pairs whose full shingle sets meet the similarity threshold."""
    joined = pairs.frame
    for side in ("other", "node"):
        hot_keys = find_hot_keys(pairs.frame, [side], pairs.totals["count"])
        joined = skew_aware_join(
            joined, texts.toDF(side, f"{side}_text"), [side], hot_keys
        )
    is_match = apply_to_texts(
        texts.sparkSession,
        similarity.linked,
        "boolean",
        F.col("node_text"),
        F.col("other_text"),
    )
    return joined.filter(is_match).select("node", "other")


def _unresolved_bucket_members(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for the members of buckets containing a pair not yet compared or connected."""
    members = materialize_with_shuffle_cleanup(
        _with_root(buckets.drop("hub"), roots)
    ).frame
    has_multiple_roots = (F.min("root") < F.max("root")).alias("divided")
    return (
        filter_duplicate_keys(members, "bucket", has_multiple_roots)
        .filter("divided")
        .select("node", "root")
        .distinct()
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
