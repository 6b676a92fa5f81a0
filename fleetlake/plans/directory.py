"""Discovery of the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlake.plans import (
    catalog,
    dashboard,
    ingest,
    models,
    monitoring,
    rollups,
    streams,
    tables,
    vehicles,
)

JOB_MODULES = (
    ingest,
    tables,
    rollups,
    dashboard,
    catalog,
    monitoring,
    vehicles,
    streams,
    models,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
