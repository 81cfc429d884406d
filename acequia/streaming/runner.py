"""Helpers for starting streaming queries and awaiting their termination."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acequia.errors import OccupiedOutputError
from acequia.operators.frames import union_all
from acequia.sources import storage
from acequia.sources.keyed import KeyedTable
from acequia.sources.readers import read_stream

OWNER_FILE = "_owner"

# Callback that processes a micro-batch, given its batch id and rows.
BatchHandler = Callable[[int, DataFrame], None]


@dataclass(frozen=True)
class Pace:
    """Trigger settings: run a batch every `cycle_seconds`, or with `drain` process all available input and stop."""

    cycle_seconds: int = 10
    drain: bool = False
    max_files: int | None = None

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Stream the files arriving at `path`, at most `max_files` per batch."""
        return read_stream(spark, path, schema, self.max_files)


@dataclass(frozen=True)
class StreamJob:
    """Running streaming queries and the tables they maintain, keyed by name."""

    queries: Sequence[StreamingQuery]
    tables: Mapping[str, KeyedTable]

    def wait(self) -> "StreamJob":
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop the queries; restarting the job resumes from their checkpoints."""
        for query in self.queries:
            query.stop()

    def read(self, name: str) -> DataFrame:
        """Read the current contents of one of the job's tables."""
        return self.tables[name].read()


def with_batch_cache(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler so that its batch is computed exactly once, for stateful streams or those that parse text.

    Batches that are plain Parquet scans are faster to reread than to cache.
    """

    def process_cached_batch(commit: int, batch: DataFrame) -> None:
        # Force evaluation: state advances only if the batch is evaluated, which a retried commit would skip.
        batch.persist().count()
        try:
            handler(commit, batch)
        finally:
            batch.unpersist()

    return process_cached_batch


def start(
    job_name: str,
    streams: Sequence[DataFrame],
    handler: Callable[..., None],
    tables: Mapping[str, KeyedTable],
    output: str,
    config: Pace,
    mode: str = "append",
) -> StreamJob:
    """Start a query that calls `handler(commit, *batches)` for each micro-batch, with the new rows of every stream.

    The streams are unioned into one query, so they advance together. The checkpoint is stored with the `tables` in
    `output`, since their commits are numbered by its batch ids.
    """
    checkpoint = storage.join_path(output, "_checkpoints", job_name)
    _bind_tables_to_checkpoint(
        streams[0].sparkSession, job_name, checkpoint, list(tables.values())
    )
    columns_by_stream = dict(enumerate(stream.columns for stream in streams))

    def on_batch(batch: DataFrame, commit: int) -> None:
        handler(
            commit,
            *(
                batch.filter(F.col("_stream") == index).select(*columns)
                for index, columns in columns_by_stream.items()
            ),
        )

    trigger = (
        {"availableNow": True}
        if config.drain
        else {"processingTime": f"{config.cycle_seconds} seconds"}
    )
    query = (
        union_all(
            stream.withColumn("_stream", F.lit(index))
            for index, stream in enumerate(streams)
        )
        .writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(on_batch)
        .start()
    )
    return StreamJob([query], tables)


def _bind_tables_to_checkpoint(
    spark: SparkSession, job_name: str, checkpoint: str, tables: Sequence[KeyedTable]
) -> None:
    """Bind the tables to one checkpoint. Batch ids from any other would be mistaken for completed commits."""
    owner_paths = [storage.join_path(table.path, OWNER_FILE) for table in tables]
    owner = storage.read_text_file(spark, storage.join_path(checkpoint, OWNER_FILE))
    has_run = bool(storage.matching_names(spark, checkpoint, "offsets/*"))
    for table, owner_path in zip(tables, owner_paths):
        table_owner = storage.read_text_file(spark, owner_path)
        is_new = not table_owner and not has_run and table.last_commit() < 0
        if not is_new and not (owner and table_owner == owner):
            raise OccupiedOutputError(
                f"{table.path} is kept by {table_owner or 'no stream'}, not by the checkpoint at {checkpoint}; "
                f"restore what is missing, or give {job_name} an output of its own"
            )
    if not has_run:
        owner = owner or f"{job_name} {uuid.uuid4()}"
        for owner_path in (storage.join_path(checkpoint, OWNER_FILE), *owner_paths):
            storage.write_text_file(spark, owner_path, owner)
