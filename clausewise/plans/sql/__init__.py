"""Reference SQL of the batch jobs, one file per job, named for what it computes.

Each file is a single SELECT over the input tables registered as views under
their table names. The statements are written for DuckDB and serve as an
independent statement of what each job returns.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
