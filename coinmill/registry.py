"""Registry of jobs: functions of ``(spark, data_dir)`` that can be run from the command line.

``data_dir`` contains the input tables as ``<table>.parquet``. Registered jobs write any output
tables to a new work directory; to choose the output paths, call the function that the job wraps.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("coinmill.plans", "coinmill.streaming", "coinmill.models")
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job under its own name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import the job modules and return all registered coin-market jobs, keyed by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
