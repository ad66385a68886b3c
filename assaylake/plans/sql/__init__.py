"""Independent reference implementations of the named jobs in plain DuckDB SQL over the same tables.

The statements are not tuned for scale; tests use them as specifications for the job output. Each
statement declares its dependencies (``shared/`` definitions or other statements) after ``-- uses:``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_FOLDER = files(__name__)
_USES_PATTERN = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _FOLDER.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a job's SQL statement, including its dependencies."""
    return with_shared_definitions(_read_sql(name))


def with_shared_definitions(query: str) -> str:
    """Prepend a query's direct and transitive dependencies as CTEs."""
    ctes = [
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(query).items()
    ]
    full_query = f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
    return _USES_PATTERN.sub("", full_query)


def _resolve_dependencies(query: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for name in " ".join(_USES_PATTERN.findall(query)).replace(",", "").split():
        dependencies |= {
            **_resolve_dependencies(_read_sql(name)),
            name: _read_sql(name),
        }
    return dependencies


def _read_sql(name: str) -> str:
    shared_path = _FOLDER / "shared" / f"{name}.sql"
    return (
        shared_path if shared_path.is_file() else _FOLDER / f"{name}.sql"
    ).read_text("utf-8")
