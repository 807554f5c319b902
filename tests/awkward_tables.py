"""Small test tables covering edge cases. All rows, including the malformed lines, are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)
PAGES = [*range(1, 61), -7, LARGEST_ID, SMALLEST_ID]
MONDAY = datetime(2025, 3, 10, tzinfo=UTC)

EDGE_CASE_ADJACENCY_LINES = [
    *(
        "",
        ",,,",
        "70,0.5",
        "id,rank,links",
        "71;0.5;2",
        "7.0,0.5,2",
        "٧,0.5,2",
        "\t72,0.5,2",
        f"{2**63},0.5,2",
    ),
    *(
        "73,NaN,2",
        "73,1e999,2",
        "73,.,2",
        "73,0.5d,2",
        "73,0x1p3,2",
        "73,,2",
        "73,Infinity,2",
    ),
    *(
        "74,0.5,2.0",
        "74,0.5,,2",
        "74,0.5,2, ",
        f"74,0.5,3,{2**63}",
        "74,0.5,2\t",
        "74,0.5,2 ",
        "74,0.5,2 3",
    ),
    *("0,0.5,1", "-0,0.5,1", "75,0.5,0,5", "75,0.5,5,00", "75,0.5,0,0"),
    *(
        " +076 , .5 , 02 ,+3,,",
        "77,5.,-0",
        "78,1E+0,78",
        "79,0,500,500",
        "80,-1e-3,1",
        "81,1e-999,1",
    ),
    *("82,0.5,1", "082,0.5,1", "83,0.5,1", "83,0.5,1,", "5,0.5"),
]

EDGE_CASE_TUPLE_LINES = [
    *(
        "",
        "(1,0.5",
        " (1,0.5)",
        "(1,0.5) ",
        "(1,0.5))",
        "(1,NaN)",
        "(1,1e999)",
        "(1.0,0.5)",
        "(1,0.5,2)",
    ),
    *(f"({2**63},0.5)", "(0,0.9)", "( +01 , 5e-1 )", "(2,-.5)", "(90,0)"),
]


def _generate_edges(rng: random.Random) -> list[tuple]:
    edges = [(rng.choice(PAGES[:50]), rng.choice(PAGES)) for _ in range(220)]
    edges += (
        [(page, 1) for page in PAGES[10:45]]
        + [(LARGEST_ID, 1), (SMALLEST_ID, -7)]
        + [(3, 4)] * 150
    )
    edges += [
        (hub, page) for hub in range(2, 9) for page in PAGES if rng.random() < 0.6
    ]
    edges += [
        (mirror, page)
        for mirror in range(100, 105)
        for page in range(20, 28 + mirror % 4)
    ]
    edges += [
        *pairwise([5, *range(110, 119)]),
        *pairwise([*range(120, 125), 6]),
        (121, 125),
        (126, 125),
    ]
    edges += [
        *pairwise([7, 130, 131, 132, 130]),
        (140, 141),
        (141, 140),
        (141, 142),
        (142, 143),
        (143, 142),
    ]
    edges += [(150, 150), (150, 150), (8, 151), (151, 151)]
    return edges + [
        (None, None),
        (160, None),
        (None, 161),
        (0, 162),
        (163, 0),
        (0, 0),
        (None, 0),
        (9, 0),
        (9, 0),
    ]


def _generate_adjacency_lines(rng: random.Random) -> list[tuple]:
    valid_lines = [
        f"{page},{rng.random() / 50},{','.join(map(str, rng.choices(PAGES, k=rng.randrange(14)))) or 0}"
        for page in PAGES
    ]
    lines_by_file = {
        "clean.txt": valid_lines[:30] + valid_lines[:1] * 20,
        "Clean.txt": [
            *valid_lines[30:],
            "84,0.01," + ",".join(map(str, rng.choices(PAGES, k=9000))),
        ],
        "odd name/ä=%.txt": EDGE_CASE_ADJACENCY_LINES,
        "": [f"85,0.5,{page}" for page in range(1, 13)],
    }
    lines = [
        (file_name, text)
        for file_name, texts in lines_by_file.items()
        for text in texts
    ]
    rng.shuffle(lines)
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_tuple_lines(rng: random.Random) -> list[tuple]:
    lines_by_date = {
        date(2025, 1, day): [
            f"({page},{rng.choice([0.001, rng.random()])})"
            for page in rng.choices(range(170), k=220)
        ]
        for day in (6, 13, 20)
    }
    lines_by_date[date(2025, 1, 13)] += EDGE_CASE_TUPLE_LINES
    lines_by_date |= {
        date(2024, 12, 2): ["(900,0.5)"],
        date(2024, 12, 9): ["(1,0.5)", "(2,0.5)"],
    }
    lines_by_date[date(2025, 2, 3)] = ["(0,1)", "x"]
    lines = [
        (run_date, text) for run_date, texts in lines_by_date.items() for text in texts
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_changes(rng: random.Random, edges: list[tuple]) -> list[tuple]:
    pairs = rng.sample(edges, 40) + [
        (3, 4),
        (150, 150),
        (170, 171),
        (172, 1),
        (173, 173),
        (None, 1),
        (1, 0),
    ]
    kinds = ["add", "add", "remove", "remove", "ADD", "", None]
    times = [
        MONDAY + timedelta(seconds=offset)
        for offset in (-1, 0, 1799, 1800, 3600, 14 * 86400)
    ]
    changes = [
        (*rng.choice(pairs), rng.choice(kinds), rng.choice([*times, None]))
        for _ in range(200)
    ]
    changes += [(page, 2, "add", rng.choice(times[:5])) for page in PAGES[:45]]
    changes += [
        (180, 181, "remove", MONDAY),
        (182, 183, "add", times[0]),
        (182, 183, "remove", times[-1]),
    ]
    delays = [
        timedelta(seconds=seconds)
        for seconds in (0, 5, 86400, 86400.000001, 20 * 86400)
    ]
    rows = [
        (index, *change, (change[3] or MONDAY) + rng.choice(delays))
        for index, change in enumerate(changes)
    ]
    return rows + rows[::9]


def _snapshots(rng: random.Random) -> list[tuple]:
    links = {
        page: rng.choices([*PAGES, 0, None], k=rng.randrange(12)) for page in PAGES[:40]
    }
    rows = [
        (page, iteration, rng.random() / 20, links[page])
        for iteration in (5, 6, 7, 8)
        for page in links
    ]
    return rows + rows[::7]


def write_edge_case_tables(folder: Path, seed: int = 1, empty: bool = False) -> str:
    """Write all query input tables and return the folder path. If ``empty`` is set, write them with no rows."""
    rng = random.Random(seed)
    edges = _generate_edges(rng)
    hosts = ["a.example"] * 5 + [
        " A.Example ",
        "b.example",
        "Ä.example",
        "ä.example",
        "\tc.example",
        "",
        " ",
        None,
    ]
    shards = [
        (5, 40, 0.1, MONDAY),
        (6, 25, 0.05, MONDAY),
        (6, None, None, MONDAY),
        (7, 20, 0.1, MONDAY),
    ]
    shards += [(7, 20, 0.1, None), (9, None, None, None)]
    tables = {
        "link_edges": ({"src": LONG, "dst": LONG}, edges),
        "adjacency_lines": (
            {"line_id": LONG, "file_name": TEXT, "line_text": TEXT},
            _generate_adjacency_lines(rng),
        ),
        "rank_tuple_lines": (
            {"line_id": LONG, "run_date": pa.date32(), "line_text": TEXT},
            _generate_tuple_lines(rng),
        ),
        "stored_ranks": (
            {"id": LONG, "rank_value": DOUBLE},
            [
                (page, rng.choice([0.001, rng.random() / 20]))
                for page in (0, 130, 163, 999, *PAGES[4:])
            ],
        ),
        "state_snapshots": (
            {"id": LONG, "iteration": INT, "inflow": DOUBLE, "links": pa.list_(LONG)},
            _snapshots(rng),
        ),
        "snapshot_shards": (
            {
                "shard_id": LONG,
                "iteration": INT,
                "vertex_count": LONG,
                "dangling_mass": DOUBLE,
                "committed_at": TIME,
            },
            [(shard_id, *shard) for shard_id, shard in enumerate(shards)],
        ),
        "link_changes": (
            {
                "change_id": LONG,
                "src": LONG,
                "dst": LONG,
                "change_kind": TEXT,
                "changed_at": TIME,
                "received_at": TIME,
            },
            _generate_changes(rng, edges),
        ),
        "page_catalog": (
            {"id": LONG, "host_name": TEXT, "url_path": TEXT},
            [
                (page, rng.choice(hosts), rng.choice(["/", "/ü", None]))
                for page in PAGES[2:]
            ]
            + [(0, "zero.example", "/"), (998, "unlinked.example", "/")],
        ),
        "topic_pages": (
            {"id": LONG, "topic": TEXT},
            [
                (10, "a"),
                (10, "a"),
                (120, "a"),
                (10, "A"),
                (163, "it's ü"),
                (130, ""),
                (0, "a"),
                (999, "absent"),
            ],
        ),
        "spam_labels": (
            {"id": LONG, "is_spam": pa.bool_()},
            [
                (page, rng.choice([True, False, False, None]))
                for page in (0, 999, *PAGES[:55])
            ],
        ),
        "part": ({"p_partkey": LONG}, [(key,) for key in range(-1, 20)]),
        "lineitem": (
            {
                "l_orderkey": LONG,
                "l_partkey": LONG,
                "l_linenumber": INT,
                "l_quantity": DOUBLE,
            },
            [
                (
                    rng.choice([1] * 9 + [*range(20)]),
                    rng.choice([None, *range(-1, 24)]),
                    rng.choice([None, 1, 2]),
                    rng.choice([None, 1, 12, 13]),
                )
                for _ in range(200)
            ],
        ),
        "weighted_links": (
            {"src": LONG, "dst": LONG, "weight": DOUBLE},
            [
                (
                    *edge,
                    rng.choice(
                        [1, 1, 2, 0.25, 3e9, 0, -1, None, float("nan"), float("inf")]
                    ),
                )
                for edge in edges
            ],
        ),
    }
    for name, (columns, rows) in tables.items():
        records = (
            [] if empty else [dict(zip(columns, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)
