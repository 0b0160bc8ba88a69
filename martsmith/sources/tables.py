"""Readers for raw tables stored at ``<folder>/<table>.parquet``, as a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from martsmith.sources.schemas import Source


def read_table(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    return spark.read.schema(source.schema).parquet(f"{folder}/{source.name}.parquet")


def read_tables(spark: SparkSession, folder: str, *sources: Source) -> list[DataFrame]:
    return [read_table(spark, folder, source) for source in sources]
