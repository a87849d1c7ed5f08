"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file computes one job's result straight from the landed tables,
registered as views under their table names.  The test suite runs both and
compares them; the SQL is a statement of the result, not how the jobs run.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
