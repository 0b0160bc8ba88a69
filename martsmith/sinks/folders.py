"""Read and write plain Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martsmith import storage
from martsmith.operators.frames import create_empty_df


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the table as read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` to the partition for ``batch_id``. A retry overwrites the same partition."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def list_committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Return the IDs of committed batches in ascending order."""
    markers = storage.glob(spark, f"{path}/batch=*/_SUCCESS")
    return sorted(
        int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
    )


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all committed batches."""
    folders = [
        f"{path}/batch={batch_id}" for batch_id in list_committed_batches(spark, path)
    ]
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_empty_df(spark, schema)
    )
