"""Test that recomputing shuffle files after executor loss does not change the results."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import accumulate
from threading import Event

import pytest

import corpus_pipeline
from eventdock.llm.packing import SEQUENCE_LENGTH

JOBS_BETWEEN_LOSSES = 3


@contextmanager
def losing_shuffle_files(spark):
    """Make Spark forget all map outputs again and again, while its jobs are running."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def drop_map_outputs() -> int:
        n_losses, next_loss_job_id = 0, 0
        while not stop_event.wait(0.005):
            if (
                job_id := max(status_tracker.getActiveJobsIds(), default=-1)
            ) >= next_loss_job_id:
                map_output_tracker.removeOutputsOnExecutor(
                    spark._jsc.sc().env().executorId()
                )
                n_losses = n_losses + 1
                next_loss_job_id = job_id + JOBS_BETWEEN_LOSSES
        return n_losses

    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(drop_map_outputs)
        try:
            yield
        finally:
            stop_event.set()
        assert loss_count_future.result() > 1


def group_ids_by_document(segments_df):
    ids_by_doc = {}
    for doc_id, _, packed_ids in sorted(
        segments_df.select("doc_id", "start", "ids").collect()
    ):
        ids_by_doc[doc_id] = ids_by_doc.get(doc_id, b"") + packed_ids
    return ids_by_doc


def test_pipeline_packs_same_token_ids_contiguously_after_shuffle_loss(
    spark, sample_dir
):
    with losing_shuffle_files(spark):
        segments_df = corpus_pipeline.run_pipeline(spark, sample_dir)
    assert group_ids_by_document(segments_df) == group_ids_by_document(
        corpus_pipeline.run_pipeline(spark, sample_dir)
    )
    spans = sorted(segments_df.select("sequence_id", "offset", "length").collect())
    starts = [
        sequence_id * SEQUENCE_LENGTH + offset for sequence_id, offset, _ in spans
    ]
    assert starts == [0, *accumulate(length for _, _, length in spans[:-1])]
