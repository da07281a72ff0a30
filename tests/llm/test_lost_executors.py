"""Results must not change when tasks are recomputed after an executor loss."""

import threading

import pytest

from segmentry.llm import queries
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "job",
    [
        queries.exact_copy_groups,
        queries.near_copy_classes,
        queries.language_model_scores,
    ],
)
def test_jobs_that_assign_row_ids_are_deterministic_after_shuffle_output_loss(
    spark, medium_dir, job
):
    expected = job(spark, medium_dir).toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    finished = threading.Event()

    def simulate_executor_loss():
        # Spark aborts a stage after four failed attempts, so inject at most three losses.
        for _ in range(3):
            finished.wait(0.8)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=simulate_executor_loss)
    fault_injector.start()
    try:
        actual = job(spark, medium_dir).toArrow()
    finally:
        finished.set()
        fault_injector.join()
    assert_same_rows(actual, expected)
