"""Ready-to-run jobs.

A job is a function `job(spark, data_dir)` that returns a DataFrame. Jobs that write also accept a `Destination`
as `target` and resume from its stored state; if it is omitted, they write to a new temporary destination.
Any additional arguments are job settings.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
