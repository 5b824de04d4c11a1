"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from headroom import plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``JOBS`` of every module in ``plans`` and ``streaming``, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def get_job_summary(job: Callable[..., DataFrame]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
