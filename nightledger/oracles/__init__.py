"""Expected-result SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file here computes, in plain join-and-group form over the
raw source tables, the result of the job of the same name.  The tests run
it with DuckDB and compare; it is written independently of the Spark plans
(for example, as-of results as correlated range joins, not as windows).
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
