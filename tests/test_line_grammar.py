"""Fuzz tests comparing the line parsers with a pure-Python reference. All lines are synthetic test data."""

import math
import random
import re

from pyspark.sql import functions as F

from ranktide.functions.lines import adjacency_error
from ranktide.sources.adjacency import parse_records, split_malformed
from ranktide.sources.rank_tuples import parse_rank_tuples
from ranktide.sources.tables import create_literal_df
from tests.comparing import collect_sorted_rows

INTEGERS = [
    "1",
    "12",
    "+12",
    "0012",
    "-7",
    " 7 ",
    "0",
    "-0",
    "+00",
    str(2**63 - 1),
    str(-(2**63)),
    "0" * 30 + "5",
]
NUMBERS = [
    "0.5",
    "2.5E-7",
    "1.",
    ".5",
    "-.5e+3",
    "1e308",
    "1.0E-99999999999",
    str(2**63),
    " 0.25",
    "0" * 400 + ".1",
]
INVALID_FIELDS = [
    "",
    " ",
    ".",
    "+",
    "1e",
    "e5",
    "1e309",
    "9" * 400,
    "NaN",
    "inf",
    "0x1p3",
    "1d",
    "1_0",
    "1 2",
    "\t1",
    "1\0",
    "٣",
]


def generate_random_fields(rng):
    field_choices = [INTEGERS, NUMBERS + INTEGERS, INTEGERS, INTEGERS, INTEGERS][
        : rng.randint(1, 5)
    ]
    return [
        rng.choice(choices if rng.random() < 0.85 else INVALID_FIELDS + NUMBERS)
        for choices in field_choices
    ]


def parse_int64(field):
    is_integer = re.fullmatch(r" *[+-]?[0-9]+ *", field)
    return int(field) if is_integer and -(2**63) <= int(field) < 2**63 else None


def number(field):
    is_decimal = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", field
    )
    return float(field) if is_decimal and math.isfinite(float(field)) else None


def parse_adjacency_line(text):
    """Return the parsed (id, rank, links) record, or the reject reason if the line is malformed."""
    fields = text.rstrip(",").split(",")
    if len(fields) < 3:
        return "too_few_fields"
    vertex = parse_int64(fields[0])
    rank = number(fields[1])
    links = [parse_int64(field) for field in fields[2:]]
    error_checks = {
        "bad_id": vertex is None,
        "bad_rank": rank is None,
        "bad_link": None in links,
        "misplaced_sentinel": vertex == 0 or (0 in links and len(links) > 1),
    }
    return next(
        (reason for reason, failed in error_checks.items() if failed),
        (vertex, rank, [*filter(None, links)]),
    )


def create_lines_df(spark, texts):
    return create_literal_df(
        spark, "line_id bigint, line_text string", enumerate(texts)
    ).repartition(2)


def test_adjacency_validation_and_parsing_match_reference_on_random_lines(spark):
    rng = random.Random(5)
    texts = [
        ",".join(generate_random_fields(rng))
        + rng.choice(["", "", "", ",", ",,", ", "])
        for _ in range(5000)
    ]
    lines_df = create_lines_df(spark, texts)
    expected = [parse_adjacency_line(text) for text in texts]
    assert collect_sorted_rows(
        lines_df.select("line_id", adjacency_error(F.col("line_text")))
    ) == [
        (line_id, result if isinstance(result, str) else None)
        for line_id, result in enumerate(expected)
    ]
    valid_df, _ = split_malformed(lines_df)
    assert collect_sorted_rows(
        parse_records(valid_df, "line_id"), "line_id", "id", "rank", "links"
    ) == [
        (line_id, *result)
        for line_id, result in enumerate(expected)
        if isinstance(result, tuple)
    ]


def test_rank_tuple_validation_and_parsing_match_reference_on_random_lines(spark):
    rng = random.Random(6)
    templates = ["({})"] * 12 + ["{}", "({}", "({}))", " ({})", "({}) ", "({},)"]
    texts = [
        rng.choice(templates).format(
            ",".join(generate_random_fields(rng)[: rng.randint(2, 3)])
        )
        for _ in range(5000)
    ]
    matches = {
        line_id: re.fullmatch(r"\(([^,]*),([^,]*)\)", text)
        for line_id, text in enumerate(texts)
    }
    parsed_rows = [
        (line_id, parse_int64(match[1]), number(match[2]))
        for line_id, match in matches.items()
        if match
    ]
    valid_rows = [row for row in parsed_rows if None not in row]
    result = parse_rank_tuples(create_lines_df(spark, texts), "line_id")
    assert collect_sorted_rows(result.ranks, "line_id", "id", "rank") == [
        row for row in valid_rows if row[1] != 0
    ]
    assert result.rejects.count() == len(texts) - len(valid_rows)
