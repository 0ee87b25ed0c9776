"""Test that operators return the same rows when shuffle output is lost mid-job, as on executor failure."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

import corpus_pipeline
from orderloom.llm import queries


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once per job. Yield the IDs of the affected jobs."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    executor_id = spark._jsc.sc().env().executorId()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.002):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                map_output_tracker.removeOutputsOnExecutor(executor_id)

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()


def pipeline_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return the pipeline's packed pieces without their sequence assignment, which depends on file splits."""
    return corpus_pipeline.run(spark, source).drop("sequence_id", "offset")


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_duplicates,
        queries.formatted_chats,
        queries.token_totals,
        queries.source_mix,
        queries.url_verdicts,
        queries.stored_tokens,
        pipeline_pieces,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample, query):
    expected = sorted(map(repr, query(spark, sample).collect()))
    status_store = spark._jsc.sc().statusStore()
    assert expected
    # Retry because of a race: a stage fails only if the output is lost before its tasks request it.
    for _ in range(10):
        with losing_shuffles(spark) as job_ids:
            assert sorted(map(repr, query(spark, sample).collect())) == expected
        if any(status_store.job(job_id).numFailedStages() for job_id in job_ids):
            return
    pytest.fail("No stage had to run again")
