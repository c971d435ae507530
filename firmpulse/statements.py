"""DuckDB reference queries, stored next to the jobs, that define each job's expected output.

A SQL file declares its dependencies on other files with a line such as ``-- uses: first, second``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def statement_names() -> frozenset[str]:
    return frozenset(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    match = _USES_PATTERN.search(_load_sql_files()[name])
    dependencies = (
        [
            dep
            for direct_dep in match[1].split(", ")
            for dep in _resolve_dependencies(direct_dep)
        ]
        if match
        else []
    )
    return list(dict.fromkeys([*dependencies, name]))


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
