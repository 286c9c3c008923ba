"""Registry of runnable jobs.

A job is a function that takes a Spark session and an input directory and returns its main
DataFrame. Additional arguments are keyword-only. Jobs that write output accept ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

# Used when no run date is given. Jobs never read the system clock, so reruns are reproducible.
DEFAULT_RUN_DAY = date(2024, 3, 5)

_JOB_PACKAGES = ("tablecraft.plans", "tablecraft.streaming")
_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
