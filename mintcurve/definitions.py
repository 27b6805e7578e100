"""Reference SQL definitions of the named queries.

Each package stores them in its ``sql`` directory, one file per query. They are written for DuckDB,
prioritise clarity over scalability, and read the input tables as views of the same name. The tests
compare every Spark job's output with its reference SQL.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _statements() -> dict[str, str]:
    sql_dirs = [package / "sql" for package in files("mintcurve").iterdir()]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def defined_names() -> set[str]:
    """Return the names of all SQL definitions, including shared intermediate steps."""
    return set(_statements())


def sql_definition(name: str) -> str:
    """Return the SQL for a query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        statement = _statements()[cte_name]
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
            if dependency in _statements() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = statement

    add_cte(name)
    clause = ",\n".join(
        f"{cte_name} AS (\n{statement}\n)" for cte_name, statement in ctes.items()
    )
    return f"WITH {clause}\nSELECT * FROM {name}"
