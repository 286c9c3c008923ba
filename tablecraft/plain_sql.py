"""Reference SQL queries for the jobs, in the DuckDB dialect.

The queries are stored as ``.sql`` files next to the jobs. They define the expected results for the
tests and are not optimized for performance. A first line of ``-- uses: a, b`` declares
dependencies on other SQL files.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def list_sql_files() -> dict[str, Path]:
    """Return a mapping from query name to SQL file path."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_statement(name: str) -> str:
    """Return a query with its dependencies inlined as CTEs.

    The query requires only the raw tables, registered as views under their own names.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = list_sql_files()[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
