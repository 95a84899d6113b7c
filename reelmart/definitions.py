"""Reference SQL definitions of the query results, which the tests run in DuckDB and compare with Spark.

Each ``sql/<name>.sql`` next to a query's code defines its expected result, written for clarity
rather than performance. It may select from the raw inputs and from other definitions.
"""

import re
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_definition_files(*extra_packages: Path) -> dict[str, Path]:
    """Map each definition name to its SQL file, searching this package and ``extra_packages``."""
    packages = (Path(__file__).parent, *extra_packages)
    return {
        path.stem: path for package in packages for path in package.glob("*/sql/*.sql")
    }


def build_definition_sql(name: str, *extra_packages: Path) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies included as CTEs."""
    paths = find_definition_files(*extra_packages)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in paths and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
