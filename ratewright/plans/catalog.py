"""Registry of runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ratewright.plans import (
    datasets,
    effects,
    evaluation,
    exploration,
    factors,
    ingestion,
    maintenance,
    streams,
    structure,
    study,
)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingestion,
    datasets,
    exploration,
    effects,
    factors,
    structure,
    evaluation,
    study,
    maintenance,
    streams,
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def accepts_out_dir(job: Job) -> bool:
    """Return whether the job has an ``out_dir`` parameter."""
    return "out_dir" in inspect.signature(job).parameters
