"""Streaming job runner and exactly-once sinks."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firmpulse.sources.scratch import materialize, scratch_block
from firmpulse.sources.stored_tables import LoadLog, MergeTable

# Takes a micro-batch and a load id that stays the same when the batch is replayed after a restart.
BatchStep = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamJob:
    """Stream writers that store checkpoints and output in ``folder``. ``result`` reads the output."""

    folder: str
    writers: Mapping[str, DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, **trigger: object) -> list[StreamingQuery]:
        """Start or resume the streams, with a trigger such as ``processingTime="1 minute"``."""
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers.items()
        ]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the queries, and return the result."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def file_sink(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a Parquet append writer, whose metadata log commits each batch's files exactly once."""
    return stream.writeStream.format("parquet").option("path", path)


def table_sink(
    stream: DataFrame, table: MergeTable | LoadLog, write_batch: BatchStep
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` on each micro-batch not yet committed to ``table``.

    The callback runs in the session that defined the stream, where adaptive query execution is not disabled.
    It must commit to ``table`` last, and all of its earlier operations must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        with scratch_block(stream.sparkSession):
            # Streaming state is only saved as the batch is consumed, so materialize it exactly once,
            # even if the batch is then skipped or the callback needs only part of it.
            materialized_df = materialize(batch_df, stream.sparkSession)
            if not table.has_load(load_id):
                write_batch(materialized_df, load_id)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)
