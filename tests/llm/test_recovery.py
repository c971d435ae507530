"""Test that jobs return the same result when an executor's shuffle output is lost mid-run."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from firmpulse.llm import queries
from tests.llm.corpora import sort_rows


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering one map output from each shuffle as it completes."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = Event()
    shuffle_statuses = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        tracker.shuffleStatuses()
    )
    excluded_ids = set(shuffle_statuses)

    def remove_map_outputs() -> int:
        n_removed = 0
        while not stop_event.wait(0.002):
            for shuffle_id in set(shuffle_statuses) - excluded_ids:
                shuffle = shuffle_statuses.get(shuffle_id)
                is_finished = (
                    shuffle
                    and shuffle.numAvailableMapOutputs()
                    == len(shuffle.mapStatuses())
                    > 0
                )
                if is_finished and (map_status := shuffle.mapStatuses()[0]):
                    shuffle.removeMapOutput(0, map_status.location())
                    excluded_ids.add(shuffle_id)
                    n_removed += 1
        return n_removed

    with ThreadPoolExecutor(1) as pool:
        removal_future = pool.submit(remove_map_outputs)
        try:
            yield
        finally:
            stop_event.set()
    assert removal_future.result() > 0


@pytest.mark.parametrize(
    "job",
    [
        queries.simhash_groups,
        queries.deduplicated_lines,
        queries.page_texts,
        queries.nearest_embeddings,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, data_dir, as_if_large, job
):
    with losing_shuffle_output(spark):
        recovered_rows = job(spark, data_dir).collect()
    assert sort_rows(recovered_rows) == sort_rows(job(spark, data_dir).collect())


def test_packed_sequences_have_no_gaps_after_shuffle_output_loss(spark, data_dir):
    with losing_shuffle_output(spark):
        pieces = queries.packed_pieces(spark, data_dir).collect()
    spans = sorted(
        (1024 * piece.sequence_id + piece.offset, piece.length) for piece in pieces
    )
    assert [start for start, _ in spans] == [
        0,
        *(start + length for start, length in spans[:-1]),
    ]
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert len(first_pieces) == queries.read_table(spark, data_dir, "documents").count()
    assert sum(piece.doc_tokens for piece in first_pieces) == sum(spans[-1])
