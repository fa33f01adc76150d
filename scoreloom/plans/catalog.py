"""Discover the predefined queries by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from scoreloom.plans import (
    drift,
    evaluation,
    fairness,
    feature_store,
    lifecycle,
    preparation,
    scorecards,
    serving,
    steps,
    streams,
    training,
)

PLAN_MODULES = (
    preparation,
    scorecards,
    feature_store,
    training,
    evaluation,
    serving,
    fairness,
    drift,
    lifecycle,
    streams,
    steps,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the plan modules' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
