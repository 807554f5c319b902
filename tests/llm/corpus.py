"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.sources.tables import create_literal_df

# Names of columns the operators create, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row_key row copy kept score label node root hash chunk leaf epoch domain host n_tokens length start offset "
    "piece ids serial draw rank verdict sketch count"
).split()


def prose(seed: object, n_words: int) -> str:
    """Generate seeded random text with sentence and line breaks and few repeated words."""
    rng = random.Random(str(seed))
    return "".join(
        f"w{rng.randrange(5000)}{rng.choice([' '] * 12 + ['. ', '.\n'])}"
        for _ in range(n_words)
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


# (doc_id, text, lang, source): nulls in every column, empty and very long texts, ties and duplicate rows.
EDGE_CASE_ROWS = [
    (1, prose(1, 80), "en", "a"),
    (1, prose(1, 80), "en", "a"),
    (2, prose(1, 80).upper(), "de", "a"),
    (3, None, "en", "b"),
    (4, "", None, "b"),
    (5, " \t\r\n\x0b\x0c", "en", None),
    (6, prose(6, 60_000), "en", "a"),
    (7, "x" * 70_000, None, None),
    (8, "Ünï çödé 😀  a  b \x00 <|endoftext|> it's  \n 中文。 É  ", "fr", "c"),
    (9, "ünï çödé 😀  a  b \x00 <|endoftext|> it's  \n 中文。 É  ", "fr", "c"),
    (9, prose(9, 30), "fr", "c"),
    (None, prose("null", 40), "en", "b"),
    (None, None, None, None),
    (-(2**63), "one two", "en", "a"),
    (2**63 - 1, "One  two", "en", "a"),
]


def documents(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text[, lang, source])``, with conflicting extra columns."""
    padded_rows = [(*row, "en", "a")[:4] for row in rows]
    docs = create_literal_df(
        spark, "doc_id bigint, text string, lang string, source string", padded_rows
    ).coalesce(3)
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    return docs.withColumns(
        {"n_chars": F.length("text").cast("bigint")} | extra_columns
    )
