"""Batch transformations over the movement and rate tables.

Beside the modules lie ``<job>.sql`` files: reference statements in DuckDB's
dialect that state what a job returns, reading the tables as views named
``wallet_transactions``, ``cdi_rates``, ``payout_ledger`` and
``landing_files``.  The test suite runs them next to the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference statement ``<name>.sql`` kept beside the operators."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all reference statements."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
