"""Validation, parsing and formatting for the two line formats.

Adjacency lines have the form ``id,rank,link[,link...]``, where a single link of 0 means no links. Rank tuples
have the form ``(id,rank)``. Only built-in expressions are used, so all processing stays in the JVM.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A link to this id marks a page without out-links. It is not a vertex.
SENTINEL = 0

_INTEGER = r" *+[+-]?[0-9]++ *+"
_NUMBER = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"

# Fast path: nearly all lines match this pattern, which rules out overflow, and skip per-field validation.
_PLAIN_ID = "[1-9][0-9]{0,17}+"
_PLAIN_LINE = rf"{_PLAIN_ID},[0-9]\.[0-9]++(?:E-[0-9]++)?(?:,0|(?:,{_PLAIN_ID})++)"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _is_integer(field: Column) -> Column:
    # The cast alone would accept tabs and control characters around the digits.
    return _matches(field, _INTEGER) & field.try_cast("bigint").isNotNull()


def _is_number(field: Column) -> Column:
    return _matches(field, _NUMBER) & (F.abs(field.try_cast("double")) < math.inf)


def _fields(text: Column) -> Column:
    return F.split(F.rtrim(text, F.lit(",")), ",")


def _link_fields(text: Column) -> Column:
    return F.slice(_fields(text), 3, F.octet_length(text))


def adjacency_error(text: Column) -> Column:
    """Return the first validation error for an adjacency line, or null if it is well-formed."""
    fields = _fields(text)
    link_fields = _link_fields(text)
    links = link_fields.try_cast("array<bigint>")
    links_are_integers = _matches(
        F.array_join(link_fields, ","), f"{_INTEGER}(?:,{_INTEGER})*+"
    )
    # A link id that overflows 64 bits is cast to null, and nulls sort first.
    link_overflows = F.get(F.sort_array(links), 0).isNull()
    has_misplaced_sentinel = (F.size(links) > 1) & F.array_contains(links, SENTINEL)
    return (
        F.when(_matches(text, _PLAIN_LINE), None)
        .when(text.isNull() | (F.size(fields) < 3), "too_few_fields")
        .when(~_is_integer(F.get(fields, 0)), "bad_id")
        .when(~_is_number(F.get(fields, 1)), "bad_rank")
        .when(~links_are_integers | link_overflows, "bad_link")
        .when(
            (adjacency_id(text) == SENTINEL) | has_misplaced_sentinel,
            "misplaced_sentinel",
        )
    )


def adjacency_id(text: Column) -> Column:
    """Parse the vertex id from a well-formed adjacency line."""
    return F.substring_index(text, ",", 1).try_cast("bigint")


def adjacency_rank(text: Column) -> Column:
    """Parse the rank from a well-formed adjacency line."""
    return F.substring_index(F.substring_index(text, ",", 2), ",", -1).try_cast(
        "double"
    )


def adjacency_links(text: Column) -> Column:
    """Parse the links from a well-formed adjacency line, in order. A dangling vertex yields an empty array."""
    return F.array_remove(_link_fields(text).try_cast("array<bigint>"), SENTINEL)


def empty_links() -> Column:
    """Return the empty link array of a dangling vertex."""
    return F.array().cast("array<bigint>")


def format_links(links: Column) -> Column:
    """Format a link array as a comma-separated string, or as the sentinel if it is empty."""
    return F.when(F.size(links) == 0, str(SENTINEL)).otherwise(
        F.array_join(links.cast("array<string>"), ",")
    )


def format_adjacency_line(vertex: Column, rank: Column, links: Column) -> Column:
    """Format an adjacency line. Vertex id 0 fails the job because it is reserved for the sentinel."""
    line = F.concat_ws(
        ",", vertex.cast("string"), rank.cast("string"), format_links(links)
    )
    return F.when(
        vertex == SENTINEL,
        F.raise_error("Adjacency text cannot hold a vertex with id 0"),
    ).otherwise(line)


def tuple_id(text: Column) -> Column:
    """Parse the vertex id from a well-formed rank tuple."""
    return F.substr(F.substring_index(text, ",", 1), F.lit(2)).try_cast("bigint")


def tuple_rank(text: Column) -> Column:
    """Parse the rank from a well-formed rank tuple."""
    return F.rtrim(F.substring_index(text, ",", -1), F.lit(")")).try_cast("double")


def tuple_error(text: Column) -> Column:
    """Return the first validation error for a rank tuple, or null if it is well-formed."""
    return (
        F.when(
            text.isNull() | ~_matches(text, rf"\({_INTEGER},{_NUMBER}\)"), "bad_shape"
        )
        .when(tuple_id(text).isNull(), "bad_id")
        .when(F.abs(tuple_rank(text)) == math.inf, "bad_rank")
    )


def format_tuple_line(vertex: Column, rank: Column) -> Column:
    """Format a rank tuple. Doubles are written with enough precision to round-trip exactly."""
    return F.concat(
        F.lit("("), vertex.cast("string"), F.lit(","), rank.cast("string"), F.lit(")")
    )
