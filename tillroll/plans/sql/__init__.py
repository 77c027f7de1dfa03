"""Plain SQL statements of what several jobs compute, one file per job.

They run on any SQL engine that has the retail tables as views under their
own names, and serve as an independent statement of each job's result.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
