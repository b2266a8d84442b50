"""Helpers for starting streaming queries and replaying stored tables as file streams."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from edgewright.runtime.jobs import attempt, run_concurrently
from edgewright.runtime.scratch import scratch_scope
from edgewright.runtime.sizing import estimate_partitions

DEFAULT_NUM_DELIVERIES = 3

# Approximate input limit per source folder for each micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 4 << 30

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader with a bounded micro-batch size."""
    return spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)


@contextmanager
def _temporary_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. Queries started in the block retain the override."""
    original_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, original_value)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query triggered every `interval` (e.g. "1 minute"), or with `availableNow` if None.

    State grows with the number of keys, so it is stored in RocksDB rather than on the heap, unless
    the session configures its own state store provider. Each batch checkpoints only changed keys.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with (
        _temporary_conf(
            spark,
            _STATE_STORE_PROVIDER_KEY,
            spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
        ),
        _temporary_conf(
            spark,
            _CHANGELOG_CHECKPOINTING_KEY,
            spark.conf.get(_CHANGELOG_CHECKPOINTING_KEY, "true"),
        ),
    ):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def start_merge_stream(
    updates: DataFrame,
    merge_fn: Callable[[DataFrame, int], None],
    out_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `merge_fn` with each micro-batch's updated rows and its 1-based batch number.

    A batch that Spark replays after a failure keeps its original number. Scratch tables are
    released at the end of each batch.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            merge_fn(batch, batch_id + 1)

    writer = updates.writeStream.outputMode("update").foreachBatch(merge_batch)
    return start(updates.sparkSession, writer, f"{out_dir}/checkpoint", interval)


def _append_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").parquet(folder)


class Feed(NamedTuple):
    """Stored rows to replay, with a numeric arrival-order column and the stream's input folder."""

    rows: DataFrame
    arrival: Column
    inbox: str
    append: Callable[[DataFrame, str], None] = _append_parquet

    def stream(self) -> DataFrame:
        """Read the Parquet files in `inbox` as a stream, using the schema of `rows`."""
        return (
            create_file_stream_reader(self.rows.sparkSession)
            .schema(self.rows.schema)
            .parquet(self.inbox)
        )

    def split(self, num_chunks: int) -> list[DataFrame]:
        """Split the rows into chunks of roughly equal size, in arrival order."""
        probabilities = [
            chunk_index / num_chunks for chunk_index in range(1, num_chunks)
        ]
        arrivals = self.rows.select(self.arrival.alias("arrival"))
        boundaries = arrivals.approxQuantile(
            "arrival", probabilities, relativeError=0.01
        )
        chunk_index = sum(
            (when(self.arrival > boundary, 1).otherwise(0) for boundary in boundaries),
            lit(0),
        )
        return [self.rows.filter(chunk_index == i) for i in range(num_chunks)]


def replay(
    feeds: Sequence[Feed],
    start_job: Callable[[], Sequence[StreamingQuery]],
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Backfill a job from stored feeds by simulating incremental file deliveries.

    The job restarts from its checkpoint after each delivery, as it would under a scheduler.
    """
    spark = feeds[0].rows.sparkSession
    state_partitions = estimate_partitions(*[feed.rows for feed in feeds], at_least=2)
    for chunks in zip(*[feed.split(num_deliveries) for feed in feeds]):
        append_tasks = [
            partial(feed.append, chunk, feed.inbox)
            for feed, chunk in zip(feeds, chunks)
        ]
        run_concurrently(spark, *append_tasks)
        with _temporary_conf(
            spark, "spark.sql.shuffle.partitions", str(state_partitions)
        ):
            queries = start_job()
        try:
            with attempt("process a delivery"):
                for query in queries:
                    query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
