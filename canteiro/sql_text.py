"""Load the reference SQL queries, in DuckDB's dialect, used to validate the results of the Spark jobs.

They are stored in each package's ``sql`` directory. A ``{{name}}`` placeholder includes another query as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files


def read_sql(name: str, package: str = "plans") -> str:
    """Load the query ``name`` with its placeholders expanded, ready to run against views named after the tables."""
    return expand_sql(
        files(f"canteiro.{package}")
        .joinpath(f"sql/{name}.sql")
        .read_text(encoding="utf-8")
    )


def expand_sql(template: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``template`` with the referenced query as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{read_sql(match[1])}\n)", template
    ).strip()
