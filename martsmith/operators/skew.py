"""Hot key detection, so operators only pay for skew handling when it is needed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from martsmith.operators.frames import filter_not_null

# A key with at most this many rows is never worth splitting.
_FEW_ROWS = 1000


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Return whether one ``key`` value may add more than 25% to its shuffle partition's load.

    Rows are counted in four hash buckets per partition, and a bucket with over twice the mean
    indicates a hot key. This scans one column and shuffles only the counts.
    """
    num_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = (
        filter_not_null(df, key).groupBy(pmod(F.hash(key), lit(num_buckets))).count()
    )
    bucket_sizes = [size for _, size in counts_df.collect()]
    return (
        max(bucket_sizes, default=0) > 2 * sum(bucket_sizes) / num_buckets + _FEW_ROWS
    )
