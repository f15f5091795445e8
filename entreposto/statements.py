"""Reference implementations of the jobs in DuckDB SQL, which tests compare with the job output.

The SQL files are in a ``sql`` folder next to the jobs. Each is named after the table it computes
and may read source tables or other files' tables. They favor readability over scalability.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_statement(name: str, given: Collection[str] = ()) -> str:
    """Build the query for ``name``, with a CTE per dependency except source or ``given`` tables."""
    tables = dict.fromkeys(_iter_in_dependency_order(name, given))
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{_read_sql(table)})" for table in tables
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def is_stated(name: str) -> bool:
    return name in _SQL_FILES


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _iter_in_dependency_order(name: str, given: Collection[str]) -> Iterator[str]:
    for table in dict.fromkeys(re.findall(r"(?:FROM|JOIN)\s+(\w+)", _read_sql(name))):
        if is_stated(table) and table not in given:
            yield from _iter_in_dependency_order(table, given)
    yield name
