"""Registry of batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from hedgerow.plans import (
    backtests,
    evaluation,
    hedging,
    maintenance,
    market_data,
    models,
    studies,
    trends,
    vendor,
)
from hedgerow.streaming import jobs as streams

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` that take ``spark, data_dir`` first, in definition order."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


BATCH_JOBS = _discover_jobs(
    market_data,
    vendor,
    trends,
    hedging,
    backtests,
    evaluation,
    models,
    studies,
    maintenance,
)
STREAMING_JOBS = _discover_jobs(streams)
JOBS = BATCH_JOBS | STREAMING_JOBS
