"""Reference DuckDB SQL for each job's expected output, run against views named after the input tables.

The queries favour clarity over performance. A file can declare dependencies on other files in a
`-- uses:` line and then reference them as tables.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """Return the named query with its dependencies included as common table expressions."""
    queries: dict[str, str] = {}
    _collect_sql_dependencies(name, queries)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_sql_dependencies(name: str, queries: dict[str, str]) -> None:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_sql_dependencies(dependency, queries)
    queries.setdefault(name, sql)
