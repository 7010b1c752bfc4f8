"""Test that jobs recover from losing shuffle output and cached blocks, as on executor failure."""

import threading
from contextlib import contextmanager

import pytest

from tests.verify import run_and_verify


@contextmanager
def repeated_losses(spark, pause):
    """Drop all shuffle output and cached blocks up to 3 times; a 4th failure aborts the stage."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def simulate_executor_loss():
        for _ in range(3):
            if stop_event.wait(pause):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.usefixtures("hot_keys_everywhere")
@pytest.mark.parametrize("name", ["links_as_of", "edge_disjoint_paths"])
def test_job_recovers_from_executor_loss(spark, odd_dir, name):
    with repeated_losses(spark, pause=1.5):
        run_and_verify(spark, name, odd_dir)
