"""Caches an expensive object, such as a model, across the tasks that a Python worker runs."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``factory`` once per worker and caches the result.

    The value is stored in a broadcast variable, which a worker retains until it runs a task from another job.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
