"""Every job by name, for the command line and for schedulers.

A job is a public function of one of these modules that takes a session and ``tables_dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from firmroll.plans import (
    daily,
    ingest,
    layers,
    linkage,
    monitoring,
    predictions,
    profiles,
    quality,
    reports,
    updates,
)
from firmroll.streaming import (
    bronze_to_gold,
    daily_intake,
    deactivation_alerts,
    run_monitor,
    state_kpis,
)

Job = Callable[..., DataFrame]

_MODULES = (
    daily,
    ingest,
    layers,
    profiles,
    quality,
    reports,
    linkage,
    updates,
    monitoring,
    predictions,
    bronze_to_gold,
    state_kpis,
    daily_intake,
    deactivation_alerts,
    run_monitor,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and "tables_dir" in inspect.signature(member).parameters
}


def get_job_description(job: Job) -> str:
    """What a job is for, in one line."""
    return inspect.getdoc(job).partition("\n")[0]
