"""DuckDB SQL that states the expected result of a query.

Each ``<query>.sql`` file beside the plans computes what the query of the
same name returns, over views named after the stored tables.  The tests
run both and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
