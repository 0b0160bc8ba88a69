"""Synthetic corpora and brute-force reference implementations shared across tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import data_dir

ASCII_LOWER = {
    code_point: code_point + 32 for code_point in range(ord("A"), ord("Z") + 1)
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "\x00",
    "İ ß É é 😀 名前",
    "a " * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score predicted label term position start end count root node block piece order row size "
    "weight copies digest kind meets payload original draw uses first shard slot kept col"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def make_dirty_df(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add a duplicate and a null-ID copy of each row, add conflicting columns, and repartition."""
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    null_id_df = df.withColumn(id_col, lit(None).cast("long"))
    return df.union(df).union(null_id_df).withColumns(extra_columns).repartition(3)


def read_parquet_rows(scale: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
