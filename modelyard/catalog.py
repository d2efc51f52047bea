"""Registry of jobs that can be run by name."""

from __future__ import annotations

import inspect
from pathlib import Path

from modelyard import streaming, upkeep
from modelyard.plans import (
    bank,
    churn,
    deliveries,
    demand,
    history,
    monitoring,
    serving,
    specimens,
)
from modelyard.plans.results import Job
from modelyard.sources import synthetic

_DOMAIN_MODULES = (
    deliveries,
    bank,
    churn,
    demand,
    specimens,
    history,
    serving,
    monitoring,
    streaming,
)
_UTILITY_MODULES = (synthetic, upkeep)

JOBS: dict[str, Job] = {
    name: getattr(module, name)
    for module in _DOMAIN_MODULES + _UTILITY_MODULES
    for name in module.__all__
}


def get_reference_sql(job: Job) -> str | None:
    """Return the co-located DuckDB query that reproduces a job's default result, or None."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
