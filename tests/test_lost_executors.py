"""Tests that order-dependent jobs return the same results when Spark recomputes stages."""

import threading

import pytest

from changelake.jobs import all_jobs
from tests.support import assert_matches_definition

# Spark aborts a stage after its fourth failed attempt.
NUM_EXECUTOR_LOSSES = 3
SECONDS_BETWEEN_LOSSES = 0.7


@pytest.fixture
def losing_shuffle_files(spark):
    """Simulate executor loss by unregistering shuffle output several times while the test runs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def simulate_executor_losses():
        for _ in range(NUM_EXECUTOR_LOSSES):
            if not stop_event.wait(SECONDS_BETWEEN_LOSSES):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=simulate_executor_losses)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "stock_replay",
        "compact_lake_files",
        "ingest_lake_to_raw",
        "stream_product_sales",
    ],
)
def test_result_is_correct_after_shuffle_file_loss(
    spark, odd_dir, small_hot_keys, losing_shuffle_files, name
):
    assert_matches_definition(all_jobs()[name](spark, odd_dir), odd_dir, name)
