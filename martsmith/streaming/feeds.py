"""Shared streaming utilities for reading file sources and running micro-batches.

Each job stores its checkpoint and tables in one directory and resumes from there. Spark replays an
interrupted batch with the same batch ID, and every job keys its output by that ID, so a job can
stop at any point without losing or duplicating data.

No job sets a watermark, because rows and their duplicates can arrive months late and must still be
counted correctly. State therefore never expires and is kept in RocksDB on disk, not on the heap.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from martsmith.sources.schemas import Source
from martsmith.workspace import scratch_scope

_UNBOUNDED_DURATION = "3650000d"
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession, folder: str, source: Source, max_batch_bytes: int = 8 * 1024**3
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` or its subdirectories.

    A backlog is processed in batches of ``max_batch_bytes``. Files are read regardless of age, for
    example after a backfill that preserves modification times. This requires retaining the names
    of all previously seen files.
    """
    return (
        spark.readStream.schema(source.schema)
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=max_batch_bytes,
            maxFileAge=_UNBOUNDED_DURATION,
        )
        .parquet(folder)
    )


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row per key. Rows are deduplicated per input partition first, so that a hot
    key does not send much of a batch to a single task."""
    per_partition = stream.withColumn("_task", spark_partition_id()).dropDuplicates(
        [*keys, "_task"]
    )
    return per_partition.drop("_task").dropDuplicates(list(keys))


def start_job(
    stream: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Trigger a micro-batch every ``interval``; if unset, process the available data and stop."""
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            write_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _apply_state_defaults(spark):
        return writer.start(checkpointLocation=f"{out_dir}/checkpoint")


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them on start."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
