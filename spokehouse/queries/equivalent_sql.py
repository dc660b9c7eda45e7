"""Equivalent DuckDB SQL for each query, written against an extract's tables.

The statements favour readability over performance and share no code with the Spark jobs, so the
tests use them as an independent check. ``sql/<query>.sql`` may reference the relations in ``sql/model``, where
each ``origin_*`` template expands to two relations, ``raw_*`` and ``landed_*``. A statement omits columns whose
values are implementation-defined, such as surrogate keys, and lists them on its first line as ``-- free: a, b``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

_IS_NUMBER = r"regexp_full_match(trim(@, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"

# Templates for macros such as as_number(column). @ is the placeholder for the first argument and # for the second.
_CASTS = {
    "as_number": f"CASE WHEN {_IS_NUMBER} AND isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END",
    "as_integer": (
        f"CASE WHEN {_IS_NUMBER} THEN try_cast(round(try_cast(trim(@, ' ') AS DECIMAL(38, 18))) AS BIGINT) END"
    ),
    "as_boolean": (
        "CASE WHEN lower(trim(@, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true"
        " WHEN lower(trim(@, ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END"
    ),
    "as_date": (
        r"CASE WHEN regexp_full_match(trim(@, ' '), '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d-[A-Za-z]{3}-\d{4}')"
        " AND @ NOT LIKE '%0000%' THEN try_strptime(trim(@, ' '), ['%Y-%m-%d', '%m/%d/%Y', '%d-%b-%Y'])::DATE END"
    ),
    "as_time": (
        r"CASE WHEN regexp_full_match(trim(@, ' '), '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')"
        " AND trim(@, ' ') NOT LIKE '0000%' THEN try_cast(rtrim(trim(@, ' '), 'Z') AS TIMESTAMP) END"
    ),
    "as_percentage": "(sign(@) * ((abs(@)::HUGEINT * 20000 + #) // nullif(2 * #::HUGEINT, 0)))::DOUBLE / 100",
    "as_money": "round(sum((@)::DECIMAL(30, 8)), 2)::DOUBLE",
}


def names() -> list[str]:
    """Return the sorted names of the queries that have an equivalent SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def fully_covered_queries() -> list[str]:
    """Return the names of the queries whose SQL statement covers every output column."""
    return [name for name in names() if not uncovered_columns(name)]


def uncovered_columns(query_name: str) -> list[str]:
    header_match = re.match(r"-- free: (.*)", _read_sql(query_name))
    return header_match[1].split(", ") if header_match else []


def build_statement(query_name: str) -> str:
    """Build a self-contained SQL statement for the named query."""
    return with_model_ctes(_read_sql(query_name))


def with_model_ctes(query: str) -> str:
    """Prepend the model relations that ``query`` depends on as CTEs and expand the cast macros."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for token in re.findall(r"(?<!')\b\w+", sql):
            if token in _load_model_relations() and token not in ctes:
                collect_dependencies(_load_model_relations()[token])
                ctes[token] = _load_model_relations()[token]

    collect_dependencies(query)
    if ctes:
        cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        query = f"WITH {cte_sql}\nSELECT * FROM (\n{query})"
    return re.sub(r"\b(as_\w+)\(([^(),]+)(?:, ([^(),]+))?\)", _expand_cast_macro, query)


def _expand_cast_macro(macro_match: re.Match) -> str:
    return (
        "("
        + _CASTS[macro_match[1]]
        .replace("@", macro_match[2])
        .replace("#", f"({macro_match[3]})")
        + ")"
    )


def _read_sql(query_name: str) -> str:
    return (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")


@cache
def _load_model_relations() -> dict[str, str]:
    return {
        path.stem.replace("origin_", prefix): path.read_text(encoding="utf-8").replace(
            "origin_", prefix
        )
        for path in (_SQL_DIR / "model").glob("*.sql")
        for prefix in ("raw_", "landed_")
    }
