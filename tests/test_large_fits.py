"""Tests for optimizations that speed up training on large datasets without changing the fitted models."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from riskloom.sources.workspace import cached_for_now


def coefficients(model):
    return {row.term: row.coefficient for row in model.coefficients().collect()}


def test_cache_uses_deserialized_storage_level(spark):
    with cached_for_now(
        spark, spark.sparkContext.parallelize(range(4), 2)
    ) as cached_rdd:
        assert cached_rdd.getStorageLevel().deserialized and cached_rdd.collect() == [
            0,
            1,
            2,
            3,
        ]
