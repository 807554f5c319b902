"""Common table expressions, in DuckDB's dialect, that the SQL statements of several queries share."""


def build_statement(*parts: str) -> str:
    """One statement from common table expressions followed by a ``SELECT``."""
    *expressions, select = parts
    return "WITH RECURSIVE " + ",\n".join(expressions) + "\n" + select


def build_power_iteration(
    iterations: int, start: str, links: str = "SELECT 0 AS lane, src, dst FROM links"
) -> str:
    """The tables ``step0`` to ``step<iterations>``, the last also as ``ranked``, and all but the first as ``steps``.

    ``start`` selects ``(lane, id, damping, jump, rank)`` and ``links`` selects ``(lane, src, dst)``. Each
    lane is ranked on its own.
    """
    tables = [
        f"arcs AS MATERIALIZED ({links})",
        f"""step0 AS MATERIALIZED (
            SELECT s.*, d.degree FROM ({start}) s (lane, id, damping, jump, rank)
            LEFT JOIN (SELECT lane, src AS id, count(*) AS degree FROM arcs GROUP BY ALL) d USING (lane, id))""",
    ]
    for i in range(iterations):
        tables.append(
            f"""step{i + 1} AS MATERIALIZED (
            SELECT {i} AS iteration, lane, id, damping, jump, degree, s.rank AS rank_before,
                   coalesce(received, 0) AS inflow, coalesce(mass, 0) AS dangling_mass,
                   jump * (1 - damping) + damping * (coalesce(received, 0) + jump * coalesce(mass, 0)) AS rank
            FROM step{i} s
            LEFT JOIN (SELECT a.lane, dst AS id, sum(rank / degree) AS received
                       FROM arcs a JOIN step{i} s ON a.lane = s.lane AND a.src = s.id GROUP BY ALL) r USING (lane, id)
            LEFT JOIN (SELECT lane, sum(rank) AS mass
                       FROM step{i} WHERE degree IS NULL GROUP BY ALL) m USING (lane))"""
        )
    tables.append(f"ranked AS (SELECT * FROM step{iterations})")
    tables.append(
        f"steps AS ({' UNION ALL '.join(f'SELECT * FROM step{i + 1}' for i in range(iterations))})"
    )
    return ",\n".join(tables)


UNIFORM_START = (
    "SELECT 0, id, 0.85e0, 1 / count(*) OVER (), 1 / count(*) OVER () FROM vertices"
)

WARM_START = "SELECT 0, id, 0.85e0, 1 / count(*) OVER (), rank FROM vertices"

_VERTICES = """vertices AS MATERIALIZED (
    SELECT src AS id FROM link_edges WHERE src <> 0 UNION SELECT dst FROM link_edges WHERE dst <> 0)"""

_DEGREES = """degrees AS MATERIALIZED (
    SELECT id, (SELECT count(*) FROM links WHERE src = id) AS out_degree,
               (SELECT count(*) FROM links WHERE dst = id) AS in_degree
    FROM vertices)"""

GRAPH = f"""{_VERTICES},
links AS MATERIALIZED (SELECT src, dst FROM link_edges WHERE src <> 0 AND dst <> 0),
{_DEGREES}"""

SIMPLE_GRAPH = f"""{_VERTICES},
links AS MATERIALIZED (SELECT DISTINCT src, dst FROM link_edges WHERE src <> 0 AND dst <> 0 AND src <> dst),
{_DEGREES}"""

CHAINS = """vertices AS (
    SELECT k, unnest(range(1, k * k + 1)) AS id FROM (SELECT floor(sqrt(count(*)))::BIGINT AS k FROM page_catalog)),
links AS (SELECT id AS src, id + 1 AS dst FROM vertices WHERE id % k <> 0)"""

SITES = "sites AS (SELECT id, lower(trim(host_name, ' ')) AS site FROM page_catalog WHERE id <> 0 AND site <> '')"

_INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_NUMBER_PATTERN = r" *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"

ADJACENCY_LINES = f"""fields AS (
    SELECT *, string_split(rtrim(line_text, ','), ',') AS texts,
           [CASE WHEN regexp_full_match(t, '{_INTEGER_PATTERN}') THEN try_cast(t AS BIGINT) END FOR t IN texts] AS integers,
           CASE WHEN regexp_full_match(texts[2], '{_NUMBER_PATTERN}') THEN try_cast(texts[2] AS DOUBLE) END AS rank
    FROM adjacency_lines),
lines AS MATERIALIZED (
    SELECT line_id, file_name, line_text, integers[1] AS id, rank, integers[3:] AS targets,
           CASE WHEN len(texts) < 3 THEN 'too_few_fields' WHEN id IS NULL THEN 'bad_id'
                WHEN rank IS NULL OR NOT isfinite(rank) THEN 'bad_rank'
                WHEN list_count(targets) < len(targets) THEN 'bad_link'
                WHEN id = 0 OR (len(targets) > 1 AND list_contains(targets, 0)) THEN 'misplaced_sentinel'
           END AS fault
    FROM fields),
judged AS MATERIALIZED (
    SELECT *, coalesce(fault, CASE WHEN id IN (
        SELECT id FROM lines WHERE fault IS NULL GROUP BY id HAVING count(DISTINCT line_text) > 1
    ) THEN 'conflicting_id' END) AS reason
    FROM lines),
records AS MATERIALIZED (SELECT DISTINCT id, rank, targets FROM judged WHERE reason IS NULL)"""

RECORD_LINKS = """links AS MATERIALIZED (
    SELECT * FROM (SELECT id AS src, unnest(targets) AS dst FROM records) WHERE dst <> 0)"""

RECORD_GRAPH = f"""{ADJACENCY_LINES},
{RECORD_LINKS},
vertices AS MATERIALIZED (
    SELECT * FROM records UNION SELECT dst, 0, [0] FROM links WHERE dst NOT IN (SELECT id FROM records))"""

RUNS = rf"""runs AS MATERIALIZED (
    SELECT run_date, id, max(rank) AS rank, count(*) AS line_count
    FROM (SELECT run_date, regexp_extract(line_text, '^\(({_INTEGER_PATTERN}),({_NUMBER_PATTERN})\)$', ['a', 'b']) AS found,
                 try_cast(found['a'] AS BIGINT) AS id, try_cast(found['b'] AS DOUBLE) AS rank
          FROM rank_tuple_lines)
    WHERE id <> 0 AND isfinite(rank) GROUP BY ALL)"""

VALID_CHANGES = """changes AS MATERIALIZED (
    SELECT DISTINCT * FROM link_changes
    WHERE src <> 0 AND dst <> 0 AND changed_at IS NOT NULL AND change_kind IN ('add', 'remove'))"""

CHANGED_GRAPH = f"""{GRAPH},
{VALID_CHANGES},
decisions AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1),
changed_links AS MATERIALIZED (
    SELECT 0 AS lane, src, dst, NULL::BIGINT AS change_id FROM links ANTI JOIN decisions USING (src, dst)
    UNION ALL SELECT 0, src, dst, change_id FROM decisions WHERE change_kind = 'add'),
changed_vertices AS (SELECT id FROM vertices UNION SELECT unnest([src, dst]) FROM changed_links)"""
