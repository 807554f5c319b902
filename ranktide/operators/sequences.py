"""Graphs derived from sequential data, such as order line items or page views within a session."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranktide.plans.ordering import with_row_number
from ranktide.plans.scratch import keep
from ranktide.plans.skew import find_hot_keys


def successor_links(items: DataFrame) -> DataFrame:
    """Build a ``(src, dst)`` link from each ``(sequence, step, id)`` row to the next row in its sequence.

    Rows are ordered by ``step``, nulls last, and then by ``id``. Very long sequences are numbered across
    multiple tasks and self-joined on position to avoid a single-task sort.
    """
    order_by = [F.asc_nulls_last("step"), "id"]
    hot_keys = find_hot_keys(items, ["sequence"])
    regular_items, skewed_items = hot_keys.split(items, ["sequence"])
    successor = F.lead("id").over(Window.partitionBy("sequence").orderBy(*order_by))
    links = regular_items.select(
        F.col("id").alias("src"), successor.alias("dst")
    ).filter("dst IS NOT NULL")
    if not hot_keys:
        return links
    numbered = keep(
        with_row_number(skewed_items, ["sequence"], order_by, hot_keys)
    ).frame
    sources = numbered.selectExpr("sequence", "position + 1 AS position", "id AS src")
    return links.union(
        sources.join(numbered, ["sequence", "position"]).selectExpr("src", "id AS dst")
    )
