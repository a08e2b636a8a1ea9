"""Registry of CLI jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfscope.plans import (
    analyses,
    catalog,
    clustering,
    data_sets,
    estimates,
    exports,
    mining,
    profiling,
    regression,
    service,
    timings,
    updates,
    uploads,
)
from shelfscope.streaming import listings as listing_streams
from shelfscope.streaming import models as model_streams
from shelfscope.streaming import timings as timing_streams
from shelfscope.streaming import uploads as upload_streams

_MODULES = (
    analyses,
    data_sets,
    service,
    catalog,
    profiling,
    uploads,
    exports,
    updates,
    regression,
    mining,
    clustering,
    timings,
    estimates,
    listing_streams,
    model_streams,
    timing_streams,
    upload_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}
