"""Simulate executor loss to check that jobs return the same rows when executor data is lost mid-run."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest

# Spark aborts a stage after four consecutive failed attempts.
EXECUTOR_LOSS_COUNT = 3


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached partitions, as Spark does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def losing_executors(spark) -> Iterator[None]:
    """Simulate up to EXECUTOR_LOSS_COUNT executor losses from a background thread while the block runs."""
    finished = Event()

    def inject_failures() -> None:
        for _ in range(EXECUTOR_LOSS_COUNT):
            if not finished.wait(0.5):
                simulate_executor_loss(spark)

    thread = Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        finished.set()
        thread.join()


def test_executor_loss_forces_recomputation_of_completed_stages(spark):
    rows_read = spark.sparkContext.accumulator(0)
    shuffled = (
        spark.sparkContext.parallelize(range(4), 1)
        .map(lambda n: (n, rows_read.add(1)))
        .partitionBy(2)
    )
    assert shuffled.count() == shuffled.count() == rows_read.value == 4
    simulate_executor_loss(spark)
    assert (shuffled.count(), rows_read.value) == (4, 8)
