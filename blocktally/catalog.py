"""Registry of jobs by name, with access to their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from blocktally import streaming
from blocktally.plans import (
    audits,
    chain,
    fleet,
    holdings,
    links,
    maps,
    models,
    reports,
    rewards,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(module, name)
    for module in (
        reports,
        chain,
        audits,
        rewards,
        holdings,
        fleet,
        maps,
        links,
        models,
        streaming,
    )
    for name in module.__all__
    if inspect.isfunction(getattr(module, name))
}


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query stored next to the job's module, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
