"""Predefined queries over a data directory (see :mod:`bidsieve.sources.dataset`).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write also take an
``output`` path, which defaults to the run's scratch directory. Companion ``_sql`` modules
provide equivalent DuckDB SQL so the results can be verified independently.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bidsieve.queries import (
    corrections,
    detectors,
    estimates,
    forest,
    profiles,
    reports,
    scores,
    validation,
    watchlists,
)

_MODULES = (
    validation,
    profiles,
    detectors,
    forest,
    scores,
    reports,
    watchlists,
    estimates,
    corrections,
)


def get_query_catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
