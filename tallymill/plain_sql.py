"""Reference SQL implementations of the models and jobs.

Each ``sql`` folder contains DuckDB queries that define the expected output of the adjacent code,
given the source tables as views. The tests compare the Spark results against these queries.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}


def statement(name: str) -> str:
    """Load ``name.sql`` and expand its references into a self-contained statement."""
    return expand_sql_references(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_sql_references(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    template = Template(sql)
    subqueries = {name: f"({statement(name)})" for name in template.get_identifiers()}
    return template.substitute(subqueries)
