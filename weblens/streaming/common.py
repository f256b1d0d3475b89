"""Helpers shared by the streaming jobs: triggers, idempotent batch writes,
and reading what the jobs wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# The production micro-batch interval.
DEFAULT_TRIGGER = "5 seconds"
AVAILABLE_NOW = "available_now"
BATCH_COLUMN = "batch"

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """``trigger`` is a processing-time interval such as ``"5 seconds"``, or
    ``"available_now"`` to process what is there and stop."""
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names a provider.

    The dedup and first-sighting states grow with the number of distinct
    keys; RocksDB holds them off the JVM heap, on local disk, and with
    changelog checkpointing each batch uploads only what changed.  A query
    restarted from a checkpoint keeps the provider recorded there.
    """
    if spark.conf.get(STATE_PROVIDER_CONF, None) is None:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
        if spark.conf.get(CHANGELOG_CONF, None) is None:
            spark.conf.set(CHANGELOG_CONF, "true")


def start_stream(writer: DataStreamWriter, trigger: str) -> StreamingQuery:
    """Start a streaming query with :func:`with_trigger`, keeping its state
    in RocksDB unless the session says otherwise."""
    prefer_rocksdb_state(SparkSession.active())
    return with_trigger(writer, trigger).start()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None,
                cluster_by: list[str] | None = None, small: bool = False) -> None:
    """Write one micro-batch's rows into ``path``, replacing whatever an
    earlier attempt of the same batch wrote: the batch id is the last
    partition column and only the partitions present are overwritten.

    ``cluster_by`` range-partitions and sorts the rows first (after the
    partition columns), so each task writes a contiguous stretch into few
    folders.  ``small`` marks output bounded by a handful of rows per day
    (counters), written as one file.
    """
    from pyspark.sql import functions as F

    parts = [*(partition_by or []), BATCH_COLUMN]
    if small:
        df = df.repartition(1)
    elif cluster_by or partition_by:
        order = [*(partition_by or []), *(cluster_by or [])]
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema_ddl: str | None = None) -> DataFrame:
    """Everything written with :func:`write_batch` under ``path``."""
    reader = spark.read
    if schema_ddl is not None:
        reader = reader.schema(schema_ddl)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query to finish and surface its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
