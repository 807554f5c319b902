"""Column expressions for document tables, which must have ``doc_id`` and ``text`` columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.plans.ordering import top_n_per_group
from ranktide.plans.scratch import keep
from ranktide.plans.skew import find_hot_keys

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def extract_words(text: Column) -> Column:
    """Extract the words of a text, in order."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def row_key() -> Column:
    """Build a key that identifies a document even if its id is null or not unique. Keys sort by id, nulls first."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``(row_key, row)``, which can be joined on the key without skew from heavily duplicated rows.

    Such rows always have a hot ``doc_id``, so they are detected from the ids alone and then deduplicated.
    """
    hot_keys = find_hot_keys(docs, ["doc_id"])
    regular_rows, hot_rows = (
        df.select(row_key(), F.struct("*").alias("row"))
        for df in hot_keys.split(docs, ["doc_id"])
    )
    return (
        regular_rows.union(keep(_deduplicate_by_key(hot_rows)).frame)
        if hot_keys
        else regular_rows
    )


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows whose ``row_key`` is in ``selected_keys``, preserving all columns.

    Rows with the same id and text are deduplicated. Each text is shuffled once, or twice if its id is a hot key.
    """
    selected = with_row_key(docs).join(
        selected_keys.select("row_key").distinct(), "row_key", "left_semi"
    )
    return _deduplicate_by_key(selected).select("row.*")


def _deduplicate_by_key(keyed_docs: DataFrame) -> DataFrame:
    """Keep one row per key. Duplicates may differ in other columns, so the choice must be stable across task retries."""
    return top_n_per_group(
        keyed_docs, ["row_key"], [F.to_json(F.col("row").dropFields("text"))], 1
    ).drop("place")
