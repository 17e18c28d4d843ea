"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from plotseek.plans import (
    corpus,
    dumps,
    indexes,
    latency,
    serving,
    standing,
    streams,
)

_JOB_MODULES = (
    corpus,
    indexes,
    dumps,
    serving,
    standing,
    latency,
    streams,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_statements() -> dict[str, str]:
    """Return the DuckDB statement of each job that has one, keyed by job name."""
    statements = {
        name: getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
        for name, job in get_all_jobs().items()
    }
    return {name: sql for name, sql in statements.items() if sql}
