"""Hash-bucketed Parquet folders whose bucket count scales with data size."""

import math
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from martsmith import storage
from martsmith.operators.packing import with_packed_ids
from martsmith.workspace import HIGH_COMPRESSION_CODEC, materialize, scratch_scope

BUCKET_BYTES = 128 << 20
# Bucket counts are powers of two up to this limit, so a key's bucket ID for a smaller count
# can be derived by modulo from its ID for a larger count.
_MAX_BUCKETS = 1 << 16
_COUNT_MARKER = "_buckets-"


def write_bucketed(
    rows: DataFrame, folder: str, key: str, bucket_bytes: int, spark: SparkSession
) -> None:
    """Overwrite ``folder`` with ``rows``, in buckets of up to about ``bucket_bytes``."""
    with scratch_scope(spark):
        staged = with_packed_ids(materialize)(rows, spark)
        size = storage.get_total_bytes(
            spark, unquote(staged.inputFiles()[0]).rpartition("/")[0]
        )
        num_buckets = min(
            _MAX_BUCKETS, 1 << (math.ceil(size / bucket_bytes) - 1).bit_length()
        )
        if num_buckets == 1:
            staged.write.parquet(
                folder, mode="overwrite", compression=HIGH_COMPRESSION_CODEC
            )
            return
        bucketed = _rebalance_by_bucket(
            staged.withColumn("_bucket", _compute_bucket_id(key, num_buckets))
        )
        bucketed.write.parquet(
            folder,
            "overwrite",
            partitionBy="_bucket",
            compression=HIGH_COMPRESSION_CODEC,
        )
        storage.touch(spark, f"{folder}/{_COUNT_MARKER}{num_buckets}")


def find_bucket_paths(folders: list[str], keys: DataFrame) -> list[list[str]]:
    """Return the paths to scan in each folder to cover the single-column DataFrame ``keys``."""
    spark = keys.sparkSession
    bucket_counts = [_read_bucket_count(spark, folder) for folder in folders]
    bucket_ids = [0]
    if max(bucket_counts, default=1) > 1:
        buckets_df = keys.select(
            _compute_bucket_id(keys.columns[0], max(bucket_counts))
        ).distinct()
        bucket_ids = [bucket for (bucket,) in buckets_df.collect()]

    def prune_buckets(folder: str, num_buckets: int) -> list[str]:
        bucket_paths = sorted(
            {f"{folder}/_bucket={bucket % num_buckets}" for bucket in bucket_ids}
        )
        if 2 * len(bucket_paths) > num_buckets:
            return [folder]
        return [path for path in bucket_paths if storage.exists(spark, path)]

    return list(map(prune_buckets, folders, bucket_counts))


@with_packed_ids
def _rebalance_by_bucket(rows: DataFrame) -> DataFrame:
    # Unlike repartitioning, rebalancing splits a skewed bucket across multiple tasks.
    return rows.hint("rebalance", "_bucket")


def _compute_bucket_id(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets))


def _read_bucket_count(spark: SparkSession, folder: str) -> int:
    markers = storage.glob(spark, f"{folder}/{_COUNT_MARKER}*")
    return int(markers[0].rpartition("-")[2]) if markers else 1
