"""DuckDB statements of query results, one ``<query>.sql`` file per query.

Each statement reads the input tables as views named after them and states,
independently of the Spark plan, what the query returns.  Tests run both and
compare.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    """``{query name: SQL text}`` for every statement shipped with the package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
