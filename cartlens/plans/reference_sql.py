"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same rows as the query of that
name over tables registered under their own names (cart_events, customers,
products, cart_sheet_exports). The test suite runs them in DuckDB and compares
them with the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files("cartlens.plans").joinpath("sql", f"{name}.sql").read_text()


def names() -> list[str]:
    """Queries that have reference SQL."""
    folder = resources.files("cartlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
