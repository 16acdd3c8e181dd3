"""Independent DuckDB reference implementations used to validate the query results.

Each file is named for what it computes. A ``-- uses: a, b as c`` line declares the other files it
depends on, which are included as CTEs. Each landed table must exist as a view of the same name.
"""

import re
from importlib.resources import files


def build_statement(name: str) -> str:
    """Build the full SQL statement for a query or relation, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    body = _resolve_dependencies(name, ctes)
    if not ctes:
        return body
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    filenames = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def _resolve_dependencies(name: str, ctes: dict[str, str]) -> str:
    folder = files(__name__) if name in names() else files(__name__) / "shared"
    sql = (folder / f"{name}.sql").read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            source, _, alias = dependency.partition(" as ")
            ctes.setdefault(alias or source, _resolve_dependencies(source, ctes))
    return sql
