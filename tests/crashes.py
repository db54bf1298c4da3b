"""Fault injection helpers for crash recovery tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from filmloom import filesystem


class SimulatedCrash(Exception):
    """Raised to simulate a Spark application crash."""


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as if every executor had been replaced."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def crash_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Inject a crash at commit `number` (1-based) and assert that the block raises.

    The crash occurs just before the commit takes effect, or just after if `after` is set.
    """
    original_move = filesystem.move_into_place
    call_counter = count(1)

    def move_or_crash(*args) -> None:
        should_crash = next(call_counter) == number
        if after or not should_crash:
            original_move(*args)
        if should_crash:
            raise SimulatedCrash("planned crash")

    with (
        patch.object(filesystem, "move_into_place", move_or_crash),
        pytest.raises((SimulatedCrash, StreamingQueryException), match="planned crash"),
    ):
        yield
