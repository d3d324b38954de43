"""Registry of reports and streaming jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from holdfast.estimates import forecasts, lifetime, propensity, segments, summaries
from holdfast.metrics import (
    active_users,
    all_filters,
    by_segment,
    cohorts,
    lifecycle,
    monthly,
    overview,
    subscriptions,
)
from holdfast.models import publish
from holdfast.quality import keys, profile, reconcile, restatement
from holdfast.streaming import activations, activity, ingest


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find functions defined in the modules whose first parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


REPORTS = _discover_jobs(
    publish,
    overview,
    monthly,
    cohorts,
    active_users,
    lifecycle,
    subscriptions,
    all_filters,
    by_segment,
    profile,
    keys,
    reconcile,
    restatement,
    summaries,
    forecasts,
    lifetime,
    propensity,
    segments,
)
STREAMS = _discover_jobs(ingest, activity, activations)


def summary(job: Callable[..., DataFrame]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
