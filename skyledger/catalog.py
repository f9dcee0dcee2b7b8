"""Job discovery. A job is a public function in a job package whose first parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from skyledger import plans, streaming

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        has_job_signature = list(inspect.signature(function).parameters)[:2] == [
            "spark",
            "data_dir",
        ]
        if (
            has_job_signature
            and function.__module__ == module.__name__
            and not name.startswith("_")
        ):
            jobs[name] = function
    return jobs


def find_jobs() -> dict[str, Job]:
    """Return all weather jobs, keyed and sorted by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))
