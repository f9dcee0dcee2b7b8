"""Reference SQL queries equivalent to the jobs, stored next to the job code and verified by the tests.

The queries target DuckDB and read from views named after the input tables. A query declares its
dependencies on other queries with a ``-- uses: first, second`` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_equivalent_sql(name: str) -> bool:
    return name in _SQL_FILES


def equivalent_sql(name: str) -> str:
    """Return a self-contained query for ``name``, with its dependencies inlined as CTEs."""
    queries: dict[str, str] = {}

    def load_with_dependencies(query_name: str) -> None:
        sql = _SQL_FILES[query_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                load_with_dependencies(dependency)
        queries.setdefault(query_name, sql)

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{query_name} AS (\n{sql})" for query_name, sql in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
