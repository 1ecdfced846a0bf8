"""Discovery of the named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdback.plans import (
    accounts,
    collateral,
    evaluation,
    features,
    ledger,
    modelling,
    streams,
    timelines,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ledger,
    accounts,
    features,
    timelines,
    modelling,
    evaluation,
    collateral,
    streams,
)

_QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def discover_queries() -> dict[str, Query]:
    """Return every public function with the signature ``(spark, data_dir) -> DataFrame``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and inspect.get_annotations(
            function, eval_str=function.__module__ == module.__name__
        )
        == _QUERY_SIGNATURE
    }
