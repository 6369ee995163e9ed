"""Build a query's expected result as a single DuckDB statement over views named after the input tables.

``sql/`` has one directory per query module, with one SELECT per file. An optional first line ``-- uses: a, b``
declares the file's dependencies.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("sql/*/*.sql")}
_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return all statement names, including those used only as dependencies."""
    return sorted(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build the named statement with its transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
