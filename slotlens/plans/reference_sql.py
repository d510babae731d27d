"""DuckDB statements that state what some queries return.

Each ``sql/<query>.sql`` file computes one query's result over the stored
tables registered as views under their own names, with the default
parameters.  They serve as an independent check of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement for query ``name``."""
    return resources.files("slotlens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    folder = resources.files("slotlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
