"""DuckDB SQL reference implementations of the queries, used as an executable spec in tests.

Each `sql` directory sits next to the Spark implementation and holds one file per result. A
`-- uses: other` directive exposes another file's result as a CTE with that name.
`-- uses: other as name` substitutes that result for `name`, including in files resolved later.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (\w+)(?: as (\w+))?$", re.MULTILINE)


def find_sql_files(*extra_packages: Path) -> dict[str, Path]:
    """Return the SQL files in this package and `extra_packages`, keyed by query name."""
    packages = (Path(__file__).parent, *extra_packages)
    return {
        file.stem: file for package in packages for file in package.glob("*/sql/*.sql")
    }


def definition(name: str, *extra_packages: Path) -> str:
    """Build a single SQL statement that computes `name` from views of the source tables."""
    sql_files = find_sql_files(*extra_packages)
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, alias: str) -> None:
        if alias not in ctes:
            sql = sql_files[query_name].read_text(encoding="utf-8")
            for dependency, dependency_alias in _USES_DIRECTIVE_PATTERN.findall(sql):
                add_cte(dependency, dependency_alias or dependency)
            ctes[alias] = sql

    add_cte(name, name)
    cte_clauses = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
