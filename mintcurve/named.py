"""Registry of named queries: the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mintcurve.analyses import queries as analyses
from mintcurve.jobs import queries as jobs
from mintcurve.learning import queries as learning
from mintcurve.plans import queries as plans
from mintcurve.quality import queries as quality
from mintcurve.sources import queries as sources
from mintcurve.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return queries by name. Each takes a session and a data directory and returns a DataFrame."""
    return {
        name: function
        for module in (sources, plans, jobs, streaming, quality, analyses, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
