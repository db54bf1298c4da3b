"""Registry of jobs available from the CLI.

A job is a function of `(spark, data_dir)` that reads the landed tables in `data_dir` and returns a
DataFrame. Any additional parameters have defaults. Jobs that write tables take a `target`
directory, which defaults to a new directory under `spark.checkpoint.dir`.
"""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOB_PACKAGES = ("filmloom.plans", "filmloom.models", "filmloom.streaming")
_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register `function` as a CLI job under its own name and return it unchanged."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import the job modules and return all registered jobs, sorted by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            importlib.import_module(f"{package}.{module.name}")
    return dict(sorted(_jobs.items()))
