"""Helpers for reading corpus tables and deduplicating documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, crc32, lit, max_by, struct

from martsmith.operators.frames import filter_not_null
from martsmith.operators.sieve import split_by_bloom_filter
from martsmith.workspace import materialize


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from all classifier training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def deduplicate_by_key(df: DataFrame, key: str, *order_columns: str) -> DataFrame:
    """Keep the row with the greatest ``order_columns`` for each ``key``, dropping null keys.

    Only the keys and the few candidate duplicate rows are shuffled.
    """
    df = filter_not_null(df, key)
    duplicate_keys = materialize(
        df.groupBy(key).agg(count("*").alias("uses")).filter("uses > 1")
    )
    if duplicate_keys.isEmpty():
        return df
    candidates_df, unique_df = split_by_bloom_filter(df, duplicate_keys, key)
    max_row = max_by(struct("*"), struct(*order_columns))
    return unique_df.union(
        candidates_df.groupBy(key).agg(max_row.alias("row")).select("row.*")
    )
