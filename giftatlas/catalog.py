"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from giftatlas import streaming
from giftatlas.plans import (
    audits,
    committees,
    donors,
    estimates,
    filings,
    geography,
    linkage,
    models,
    networks,
    report,
)
from giftatlas.plans.report import steps

JOB_MODULES = (
    report,
    geography,
    filings,
    audits,
    linkage,
    donors,
    committees,
    estimates,
    networks,
    models,
    streaming,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs exported by each job module, followed by the individual report steps."""
    exported_jobs = {
        name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
    }
    report_steps = {
        name: function
        for name, function in inspect.getmembers(steps, inspect.isfunction)
        if function.__module__ == steps.__name__ and not name.startswith("_")
    }
    return exported_jobs | report_steps
