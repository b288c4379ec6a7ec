"""Run a streaming job, either over the currently available data or indefinitely."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from evenkeel.sources.scratch import is_local_mode

# Late edits are never dropped, so state is unbounded. Use RocksDB to keep it on disk, off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# With changelog checkpointing, a restart would replay entire tables into state key by key, whereas
# RocksDB snapshot files are simply copied. Tracking the row count would cost a lookup per key.
_SEEDED_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream of new or updated rows and the ``foreachBatch`` function that writes them.

    Spark replays the unfinished micro-batch after a restart, so ``store`` must be idempotent.
    The checkpoint directory and the target tables must stay consistent: reset both or neither.
    If ``feeds_itself`` is set, the job is caught up only once it has also consumed its own output.
    If ``seeded`` is set, the job's initial state holds entire tables.
    """

    updates: DataFrame
    store: Callable[[DataFrame, int], None]
    feeds_itself: bool = False
    seeded: bool = False

    def start(self, checkpoint_dir: str, trigger_interval: str) -> StreamingQuery:
        """Start or resume the query with a processing-time trigger, e.g. ``5 minutes``."""
        return self._start(checkpoint_dir, processingTime=trigger_interval)

    def catch_up(self, checkpoint_dir: str) -> None:
        """Process everything that has arrived since the last run, then stop."""
        if not self.feeds_itself:
            self._start(checkpoint_dir, availableNow=True).awaitTermination()
            return
        query = self.start(checkpoint_dir, "0 seconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def _start(self, checkpoint_dir: str, **trigger: object) -> StreamingQuery:
        writer = self.updates.writeStream.outputMode("update").foreachBatch(self.store)
        with _stream_defaults(self.updates.sparkSession, self.seeded):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)


@contextmanager
def _stream_defaults(spark: SparkSession, seeded: bool) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup."""
    defaults = _STATE_SETTINGS | (_SEEDED_STATE_SETTINGS if seeded else {})
    if is_local_mode(spark):
        # Streaming queries never coalesce shuffle partitions, and each has its own state store.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
