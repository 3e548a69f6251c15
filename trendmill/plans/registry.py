"""Registry for looking up the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendmill.plans import (
    estimates,
    feed,
    ingest,
    live,
    maintenance,
    models,
    quality,
    reports,
    tags,
    trends,
)

_MODULES = (
    ingest,
    reports,
    feed,
    quality,
    maintenance,
    trends,
    tags,
    live,
    estimates,
    models,
)


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
