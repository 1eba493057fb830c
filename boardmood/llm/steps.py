"""Ways of handing one step's result to the next."""

from collections.abc import Callable
from contextlib import ExitStack
from contextvars import ContextVar
from functools import wraps

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright

from boardmood.scratch import materialize, materialized

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_checkpoint_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "passing_steps", default=None
)


def checkpoint_step(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to the shared working space and read them back, so that no later failure repeats this step.

    The step's shuffle files are of no use after that, and Spark is told to release them at once.
    """
    settings = rows.sparkSession.conf
    before = settings.get(_SHUFFLE_CLEANUP_CONF)
    settings.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        steps = _checkpoint_cleanup_stack.get()
        return (
            steps.enter_context(materialized(rows, label))
            if steps
            else materialize(rows, label)
        )
    finally:
        settings.set(_SHUFFLE_CLEANUP_CONF, before)


def keeping_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Settle an operator's result, and then remove the steps that it settled on the way."""

    @wraps(operator)
    def run(*arguments, **options) -> DataFrame:
        with ExitStack() as steps:
            outer = _checkpoint_cleanup_stack.set(steps)
            try:
                result = operator(*arguments, **options)
            finally:
                _checkpoint_cleanup_stack.reset(outer)
            return checkpoint_step(result, operator.__name__.strip("_"))

    return run


def collect_bitmap(rows: DataFrame, bit: Column, n_bytes: int) -> np.ndarray:
    """A bit array, a multiple of eight bytes long, with every row's bit set. Only the array itself is collected."""
    filled = (
        rows.select(bit.alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_bytes // 8, "<i8")
    words[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    return words.view(np.uint8)
