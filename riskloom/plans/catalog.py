"""Discovery of all available reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import (
    evaluation,
    exploration,
    monitoring,
    policy,
    preparation,
    quality,
    research,
    scoring,
    study,
    training,
)
from riskloom.streaming import backfills

MODULES = (
    quality,
    exploration,
    preparation,
    research,
    study,
    training,
    evaluation,
    policy,
    scoring,
    monitoring,
    backfills,
)


def _is_report(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions defined in ``MODULES``, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
        and _is_report(member)
    }
