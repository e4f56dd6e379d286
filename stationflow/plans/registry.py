"""Registry that the CLI uses to look up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationflow.plans import (
    availability,
    demand,
    feed,
    forecasts,
    lake,
    models,
    statistics,
    streams,
    workforce,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    streams,
    feed,
    lake,
    statistics,
    forecasts,
    demand,
    availability,
    models,
    workforce,
)


def all_plans() -> dict[str, Plan]:
    """Return all public functions defined in `MODULES`, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
