"""Reference SQL definitions of the tables and reports, in DuckDB's dialect.

Definitions live in each package's ``sql`` directory. They specify a job's expected output and are
not written to scale; tests compare the Spark jobs against them. A ``-- uses: a, b`` line declares
dependencies on other definitions.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_definition(name: str) -> str:
    """Return the named definition as a single SQL statement over the raw tables."""
    return prepend_dependency_ctes(_read_definition_sql(name))


def get_definition_names() -> set[str]:
    """Return the names of all definitions."""
    return {path.stem for path in _PACKAGE.glob("*/sql/*.sql")}


def prepend_dependency_ctes(sql: str) -> str:
    """Prepend the transitive dependencies of ``sql`` as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{query})" for name, query in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            query = _read_definition_sql(name)
            dependencies |= _resolve_dependencies(query) | {name: query}
    return dependencies


def _read_definition_sql(name: str) -> str:
    for path in _PACKAGE.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"No SQL definition is called {name!r}")
