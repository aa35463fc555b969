"""Job registry. A job is a public function whose first parameters are ``spark, data_dir``."""

import inspect
from collections.abc import Callable
from types import ModuleType

from linernotes.plans import (
    artists,
    genres,
    ingest,
    models,
    network,
    profiles,
    publishing,
    reporting,
    tracks,
    updates,
)
from linernotes.streaming import catalogue, feed

_REPORTING_MODULES = (ingest, profiles, reporting, publishing)
_ANALYSIS_MODULES = (tracks, artists, genres, updates, network, models)
_STREAMING_MODULES = (catalogue, feed)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the jobs defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*_REPORTING_MODULES, *_ANALYSIS_MODULES, *_STREAMING_MODULES)
