"""Incremental upserts into the products table from landed catalogue exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from martsmith.ingest.loads import screened
from martsmith.operators.ranking import get_latest_per_key
from martsmith.sinks.keyed_table import KeyedTable
from martsmith.sources.landing import ARRIVAL_ORDER, read_landed_files
from martsmith.sources.schemas import LANDING_FILES, PRODUCTS
from martsmith.sources.tables import read_table
from martsmith.workspace import resolve_output_dir

_LINEAGE_SCHEMA = LANDING_FILES.part("arrived_at", "file_id")


def get_products_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    schema = StructType(PRODUCTS.schema.fields + _LINEAGE_SCHEMA.fields)
    return KeyedTable(spark, f"{out_dir}/products", schema, PRODUCTS.key)


def upsert_products(catalogue: DataFrame, files: DataFrame, out_dir: str) -> DataFrame:
    """Upsert exports into the table in ``out_dir``, seeded from ``catalogue``, and return it.

    Each product takes its latest valid record, including nulls. Columns missing from that record's
    file fall back to the catalogue values, so the result is independent of file merge order.
    """
    table = get_products_table(catalogue.sparkSession, out_dir)
    if not table.exists():
        table.merge(
            catalogue.withColumns(dict.fromkeys(_LINEAGE_SCHEMA.names, lit(None)))
        )
    value_columns = PRODUCTS.columns[1:]
    originals = catalogue.select("product_id", struct(*value_columns).alias("original"))
    applied_versions = (
        table.log()
        .filter(isnotnull("file_id"))
        .groupBy("product_id")
        .agg(F.max(struct(*_LINEAGE_SCHEMA.names)).alias("merged_from"))
    )
    is_newer = isnull("merged_from") | (
        struct(*_LINEAGE_SCHEMA.names) > col("merged_from")
    )
    original = col("original")
    merged_values = {
        name: when(array_contains("header", name), col(name)).otherwise(original[name])
        for name in value_columns
    }
    with screened(files, PRODUCTS, out_dir) as records:
        latest_records = get_latest_per_key(records, PRODUCTS.key, ARRIVAL_ORDER)
        changes = latest_records.join(applied_versions, "product_id", "left").filter(
            is_newer
        )
        table.merge(
            changes.join(originals, "product_id", "left").withColumns(merged_values)
        )
    return table.read().select(
        *PRODUCTS.columns, col("file_id").alias("source_file_id")
    )


def products_upsert_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the landed catalogue exports into the stored products table."""
    catalogue = read_table(spark, data_dir, PRODUCTS)
    files = read_landed_files(spark, data_dir)
    return upsert_products(catalogue, files, resolve_output_dir(spark, out_dir))
