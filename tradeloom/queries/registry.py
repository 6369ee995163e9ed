"""Registry of all public queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradeloom.queries import (
    feed,
    intake,
    matching,
    orders,
    payments,
    prices,
    streams,
    sync,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (feed, sync, prices, orders, payments, intake, matching, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
