"""Helpers for starting streaming jobs.

Each job is a function that returns a ``DataStreamWriter`` with its sink and checkpoint set. The
checkpoint is stored next to the job's tables, so a job restarted on the same path resumes from it.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lauter.session import preferring

# These jobs accept arbitrarily late data, so their state is unbounded and belongs on disk.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def follow(
    spark: SparkSession, writer: DataStreamWriter, interval: str = "1 minute"
) -> StreamingQuery:
    """Start a job with a processing-time trigger. It runs until stopped."""
    with preferring(spark, _ROCKSDB_STATE_STORE_CONF):
        return writer.trigger(processingTime=interval).start()


def process_available_input(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a job until it has processed all currently available input."""
    with preferring(spark, _ROCKSDB_STATE_STORE_CONF):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
