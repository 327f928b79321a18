"""Reference SQL that defines expected query results, stored in each package's ``sql`` directory.

The statements run on DuckDB against views named after the input tables, and share no code with the
Spark jobs. Tests compare each job's output with its reference SQL. A file may start with
``-- uses: package/name`` lines, which include other files as CTEs named after those files.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_specification(name: str) -> bool:
    """Return whether reference SQL exists for ``package/name``."""
    return _get_sql_file(name).is_file()


def load_specification(name: str) -> str:
    """Load the reference SQL for ``package/name``, including its dependencies as CTEs."""
    sql = _get_sql_file(name).read_text("utf-8")
    dependencies: dict[str, str] = {}
    _collect_dependencies(sql, dependencies)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name.split('/')[1]} AS (\n{body})" for name, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for name in line.split():
            if name not in dependencies:
                body = _get_sql_file(name).read_text("utf-8")
                _collect_dependencies(body, dependencies)
                dependencies[name] = body


def _get_sql_file(name: str) -> Traversable:
    package, query_name = name.split("/")
    return files("pitchlake") / package / "sql" / f"{query_name}.sql"
