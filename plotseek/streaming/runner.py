"""Configure streaming queries and start them from their checkpoints."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plotseek.operators.scaling import partition_count
from plotseek.workspace import short_lived_tables

_STATE_STORE = "spark.sql.streaming.stateStore"

# Late or duplicate rows can arrive at any time, so no watermark evicts the deduplication state.
# RocksDB keeps that state on disk. Explicit session settings take precedence over these defaults.
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as "1 minute", the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. ``write_batch`` must be idempotent to handle retries."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_tables():
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        spark = stream.sparkSession
        partition_conf = {"spark.sql.shuffle.partitions": str(partition_count(spark))}
        with _apply_session_defaults(spark, _STATE_DEFAULTS | partition_conf):
            return writer.start(checkpointLocation=self.checkpoint)


@contextmanager
def _apply_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply unset settings only temporarily, since a query copies the session config on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
