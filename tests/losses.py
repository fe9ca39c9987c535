"""Simulate executor loss in a local Spark session."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

# Must stay below the test session's maximum number of stage attempts.
EXECUTOR_LOSS_COUNT = 20
LOSS_INTERVAL_SECONDS = 0.3


def simulate_executor_loss(spark) -> None:
    """Drop the sole local executor's shuffle output and cached RDDs, as the scheduler does on a loss."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keys():
        spark_env.blockManager().master().removeRdd(rdd_id, False)


@contextmanager
def repeated_losses(spark) -> Iterator[None]:
    stop_event = threading.Event()

    def inject_executor_losses() -> None:
        for _ in range(EXECUTOR_LOSS_COUNT):
            if stop_event.wait(LOSS_INTERVAL_SECONDS):
                return
            simulate_executor_loss(spark)

    injector_thread = threading.Thread(target=inject_executor_losses)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
