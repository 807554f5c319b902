"""A synthetic graph of ``k`` chains with ``k`` vertices each, for load tests with known expected results.

Ids range from 1 to ``k * k``. Each chain starts at a vertex with no in-links and ends at a dangling vertex.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.functions.lines import SENTINEL
from ranktide.plans.loop import choose_partition_count


def chain_edges(spark: SparkSession, k: int) -> DataFrame:
    """Generate ``(src, dst)`` edges linking each vertex to the next, and each chain's last vertex to the sentinel."""
    if not isinstance(k, int) or k < 0:
        raise ValueError(f"k must be a whole number of 0 or more, not {k}")
    vertices = spark.range(
        1, k * k + 1, numPartitions=choose_partition_count(spark, k * k)
    )
    vertex_id = F.col("id")
    return vertices.select(
        vertex_id.alias("src"),
        F.when(vertex_id % k == 0, SENTINEL).otherwise(vertex_id + 1).alias("dst"),
    )


def chain_records(spark: SparkSession, k: int, rank: float) -> DataFrame:
    """The same graph as ``(id, rank, links)`` records. ``rank`` is used as given, not scaled."""
    if not math.isfinite(rank):
        raise ValueError(f"rank must be finite, not {rank}")
    return chain_edges(spark, k).select(
        F.col("src").alias("id"),
        F.lit(float(rank)).alias("rank"),
        F.array_remove(F.array("dst"), SENTINEL).alias("links"),
    )
