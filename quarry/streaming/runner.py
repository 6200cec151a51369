"""Running a streaming query over what has arrived, and reading its result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
HEAP_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Counts stored rows for a metric, at the price of one more look-up for every row written.
ROW_COUNT = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
# Reserves megabytes for the log of every store; a join has four stores for each partition.
RESERVE = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"


def run_available(
    writer: DataStreamWriter, checkpoint: str, name: str | None = None, every: str | None = None
) -> StreamingQuery:
    """Process everything available now in as many micro-batches as the source allows, then stop.

    The checkpoint makes a rerun continue where the last one stopped. With
    ``every`` (for example ``"10 seconds"``) the query keeps running on that
    processing-time trigger instead and is returned at once.
    """
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=every) if every else w.trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = _start(w)
    if every:
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def _start(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state lives in RocksDB, on disk, unless the session names another store.

    Stored rows are not counted and no disk is reserved, unless the session asks for it.
    """
    conf = SparkSession.active().conf
    before = {key: conf.get(key, None) for key in (PROVIDER, ROW_COUNT, RESERVE)}
    if before[PROVIDER] not in (None, HEAP_STORE):
        return writer.start()
    conf.set(PROVIDER, DISK_STORE)
    for key in (ROW_COUNT, RESERVE):
        conf.set(key, before[key] or "false")
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            conf.set(key, value) if value else conf.unset(key)


def each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function so the micro-batch is computed once and released afterwards."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return run
