"""Audits of the six mart sources: column profiles, duplicate keys and join coverage."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from martsmith.operators.frames import create_literal_df, union_by_name
from martsmith.sources.schemas import (
    CUSTOMERS,
    DOUBLE,
    INT,
    ITEMS,
    MART_SOURCES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    TEXT,
    TIMESTAMP_NTZ,
    Source,
    build_schema,
)
from martsmith.sources.tables import read_table

# Source table pairs joined by the marts, grouped by join key.
JOIN_RELATIONSHIPS = {
    "customer_id": [(ORDERS, CUSTOMERS)],
    "order_id": [(ORDERS, ITEMS), (ORDERS, PAYMENTS), (ITEMS, REVIEWS)],
    "product_id": [(ITEMS, PRODUCTS)],
}

_CELL_SCHEMA = build_schema(
    column_name=TEXT, text=TEXT, number=DOUBLE, time=TIMESTAMP_NTZ
)


def profile_columns(tables: Mapping[Source, DataFrame]) -> DataFrame:
    """Compute the row count, null count, exact distinct count and range of each column.

    Each table is scanned once. Values are pre-aggregated before the shuffle, so columns that
    are mostly null or dominated by one value are cheap to profile.
    """
    group_cols = ["table_name", "column_name"]
    value_counts = (
        union_by_name(*(_unpivot_columns(source, df) for source, df in tables.items()))
        .groupBy(*group_cols, "text", "number", "time")
        .count()
    )
    zero_rows = [(source.name, name, 0) for source in tables for name in source.columns]
    zero_counts = create_literal_df(
        value_counts.sparkSession, [*group_cols, "count"], zero_rows
    )
    is_null = isnull("text") & isnull("number") & isnull("time")
    return (
        union_by_name(value_counts, zero_counts)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(length("text")).alias("max_length"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
        )
    )


def _unpivot_columns(source: Source, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with the value in ``text``, ``number`` or ``time`` by type."""
    null = lit(None)

    def build_cell(column: StructField) -> Column:
        dtype = DOUBLE if column.dataType == INT else column.dataType
        values = (
            column.name if field.dataType == dtype else null
            for field in _CELL_SCHEMA.fields[1:]
        )
        return struct(lit(column.name), *values).cast(_CELL_SCHEMA)

    return df.select(
        lit(source.name).alias("table_name"),
        inline(array(*map(build_cell, source.schema))),
    )


def find_duplicate_keys(tables: Mapping[Source, DataFrame]) -> DataFrame:
    """Find keys with multiple rows: exact duplicates if ``versions`` is 1, otherwise conflicts."""

    def find_duplicates(source: Source, df: DataFrame) -> DataFrame:
        key_id, *key_number = map(col, source.key)
        return (
            df.groupBy(*source.columns)
            .count()
            .groupBy(*source.key)
            .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
            .filter("row_count > 1")
            .select(
                lit(source.name).alias("table_name"),
                key_id.alias("key_id"),
                coalesce(*key_number, lit(None)).cast("int").alias("key_number"),
                "row_count",
                "versions",
            )
        )

    return union_by_name(
        *(find_duplicates(source, df) for source, df in tables.items())
    )


def audit_join_coverage(tables: Mapping[Source, DataFrame]) -> DataFrame:
    """Count the rows each join would drop, keep or fan out, in both directions.

    No join is executed. All metrics are derived from per-key row counts, computed in a single
    shuffle across the tables that share a join key.
    """
    reports = []
    for key, pairs in JOIN_RELATIONSHIPS.items():
        sources = list(dict.fromkeys(source for pair in pairs for source in pair))
        ids = union_by_name(
            *(tables[s].select(key, lit(True).alias(s.name)) for s in sources)
        )
        key_counts = ids.groupBy(key).agg(
            *(count(s.name).alias(s.name) for s in sources)
        )
        metrics = [
            _build_coverage_metrics(key, *sides)
            for pair in pairs
            for sides in (pair, pair[::-1])
        ]
        reports.append(key_counts.agg(array(*metrics).alias("links")))
    return union_by_name(*reports).select(inline("links"))


def _build_coverage_metrics(join_key: str, left: Source, right: Source) -> Column:
    row_count = col(left.name)
    match_count = when(isnotnull(join_key), col(right.name))
    metrics = {
        "null_id_rows": when(match_count.isNull(), row_count),
        "unmatched_rows": when(match_count == 0, row_count),
        "single_match_rows": when(match_count == 1, row_count),
        "multi_match_rows": when(match_count > 1, row_count),
        "matched_pairs": row_count * match_count,
    }
    return struct(
        lit(left.name).alias("from_table"),
        lit(right.name).alias("to_table"),
        *(zeroifnull(F.sum(metric)).alias(name) for name, metric in metrics.items()),
    )


def _read_mart_sources(spark: SparkSession, data_dir: str) -> dict[Source, DataFrame]:
    return {source: read_table(spark, data_dir, source) for source in MART_SOURCES}


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts, distinct counts and ranges for every column of the six sources."""
    return profile_columns(_read_mart_sources(spark, data_dir))


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the six sources, which would fan out mart rows."""
    return find_duplicate_keys(_read_mart_sources(spark, data_dir))


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each mart join would drop, pad with nulls or fan out."""
    return audit_join_coverage(_read_mart_sources(spark, data_dir))
