"""Helpers for running streaming queries that apply each micro-batch exactly once."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changelake.errors import MissingCheckpointError
from changelake.operators.merge import LAST_BATCH, Merge, next_batch
from changelake.session import cached, create_local_df
from changelake.sources.dataset import open_output, stream_table
from changelake.sources.warehouse import Warehouse
from changelake.tables import TOPIC_RECORDS

logger = logging.getLogger(__name__)

# State grows with the number of distinct keys, so store it on disk rather than on the executor heap.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or with the ``availableNow`` trigger if it is None."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_settings(spark):
        return triggered_writer.option("checkpointLocation", checkpoint_dir).start()


def start_merge_stream(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    merge_fn: Merge,
    every: str | None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``merge_fn`` and then commits the batch ID.

    For a ``stateful`` stream, a batch contains the updated rows of the aggregation. After a restart Spark replays
    the last batch. Unless its ID was committed, it is merged again, which is safe because the merge is idempotent.
    While the query runs it must be the only writer to its tables.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in a stateful stream's own session; the union rebinds the batch to our session.
        with cached(
            create_local_df(spark, [], batch_df.schema).union(batch_df)
        ) as cached_df:
            if stateful:
                # Spark commits state as the rows are consumed, so even a replayed batch must be read in full.
                cached_df.count()
            if batch_id > warehouse.progress(name).get(LAST_BATCH, -1):
                with next_batch(warehouse, name, batch_id) as batch:
                    merge_fn(batch, cached_df)
                logger.info("%s merged batch %d", name, batch_id)

    checkpoint = f"streams/{name}"
    if LAST_BATCH in warehouse.progress(name) and not warehouse.folder.exists(
        checkpoint
    ):
        raise MissingCheckpointError(
            f"{warehouse.folder / checkpoint} is gone; start this stream in a new warehouse"
        )
    writer = stream.writeStream.outputMode(
        "update" if stateful else "append"
    ).foreachBatch(process_batch)
    return start(spark, writer, warehouse.folder / checkpoint, every)


def process_available_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    start_job: Callable[[DataFrame, Warehouse], StreamingQuery],
) -> Warehouse:
    """Run a job over the unprocessed topic records in ``data_dir``, and return its warehouse."""
    warehouse = open_output(spark, output)
    start_job(
        stream_table(spark, data_dir, TOPIC_RECORDS), warehouse
    ).awaitTermination()
    return warehouse


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings that the session has not set. A query copies them on start."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
