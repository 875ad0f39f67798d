"""Fault tolerance tests: simulated executor loss (tasks, shuffle files) must not change results."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.support import assert_same_rows
from ticketloom.llm import queries

# Spark aborts a stage after repeated failures, so inject at most one failure per this many jobs.
JOBS_PER_FAILURE = 2


def run_with_task_failures(spark, action):
    """Run `action` with injected failures and return its result and the number of killed tasks."""
    sc = spark.sparkContext._jsc.sc()
    num_killed = 0
    next_failure_job_id = 0
    dag_scheduler = sc.dagScheduler()
    task_scheduler = sc.taskScheduler()
    spark_env = sc.env()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.02).not_done:
            job_id, latest_task_id = (
                dag_scheduler.nextJobId(),
                task_scheduler.nextTaskId() - 1,
            )
            if job_id >= next_failure_job_id and sc.killTaskAttempt(
                latest_task_id, False, "lost"
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                num_killed, next_failure_job_id = (
                    num_killed + 1,
                    job_id + JOBS_PER_FAILURE,
                )
    return future.result(), num_killed


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.hilbert_shards,
        queries.stored_token_ids,
        queries.simhash_groups,
        queries.mixed_sources,
        queries.exact_copy_groups,
        queries.katz_scores,
    ],
)
def test_results_are_unchanged_after_task_retries(spark, small_data, many_tasks, query):
    expected = query(spark, small_data).toArrow()
    result, num_killed = run_with_task_failures(
        spark, lambda: query(spark, small_data).toArrow()
    )
    assert num_killed > 0
    assert_same_rows(result, expected)
