"""Every named query by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartflow.plans import gold, producer, quality, reports, silver, streams, topic, validation

_MODULES = (silver, gold, quality, reports, producer, topic, validation, streams)
_HELPERS = {"topic_stream", "half_up_sql"}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public ``(spark, tables_dir) -> DataFrame`` functions of the plan modules."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and getattr(fn, "__module__", "") == module.__name__
                    and not name.startswith("_") and name not in _HELPERS):
                found[name] = fn
    return found
