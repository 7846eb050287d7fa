"""DuckDB SQL that states what some jobs return, kept beside the jobs as ``<job>.sql``.

The SQL runs over the input tables registered as DuckDB views under their own
names. It is an independent statement of each job's result, used by the tests
to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
