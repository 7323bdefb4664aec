"""Plain SQL definitions of the reports, for cross-checking results in a second engine.

Each package keeps them in its `sql` directory, written in DuckDB's dialect against the snapshot's
table names. They favour readability over performance. A `-- uses: a, b` line declares the other
definitions that a file depends on.
"""

import re
from functools import cache
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definitions() -> set[str]:
    return set(_find_sql_files())


def portable_sql(name: str) -> str:
    """Return the named definition as a single SQL statement, including its dependencies."""
    return with_definitions(_find_sql_files()[name].read_text(encoding="utf-8"))


def with_definitions(statement: str) -> str:
    """Prepend the dependencies declared in `statement` as CTEs."""
    dependencies = [
        name for line in _USES.findall(statement) for name in line.split(", ")
    ]
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{portable_sql(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
