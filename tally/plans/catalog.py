"""Every named query of the ``*_queries`` modules, found by name: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tally.plans import feed_queries, job_queries, lines_queries, scd_queries, stream_queries, tournament_queries

MODULES = (tournament_queries, feed_queries, scd_queries, lines_queries, job_queries, stream_queries)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))
