"""Shared test helpers for Spark sessions, small test tables and comparisons with DuckDB."""

import datetime
import hashlib
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from martsmith.functions.orders import DELIVERED, ESTIMATED, PURCHASED
from martsmith.sources.csv_files import write_csv
from martsmith.sources.schemas import ALL_SOURCES, MART_SOURCES, TIMESTAMP_NTZ, Source
from martsmith.sources.tables import read_table

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<bigint>": "BIGINT[]",
}


def create_local_session(shared_dir: str) -> SparkSession:
    """Create a local session in a non-UTC time zone with DST to expose timestamp shifts."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", shared_dir)
        .config("spark.sql.warehouse.dir", f"{shared_dir}/warehouse")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def data_dir(scale: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return f"{root}/{scale}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def data_moved(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict that is populated on exit with the block's shuffle and write metrics."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    registry = metrics.getSourcesByName("executor").head().metricRegistry()
    counters = {
        "shuffled_rows": registry.getCounters()["shuffleRecordsWritten"],
        "shuffled_bytes": registry.getCounters()["shuffleBytesWritten"],
        "written_bytes": registry.getCounters()["bytesWritten"],
    }
    baseline = {name: counter.getCount() for name, counter in counters.items()}
    deltas = {}
    yield deltas
    deltas.update(
        {
            name: counter.getCount() - baseline[name]
            for name, counter in counters.items()
        }
    )


def hex_id(seed: object) -> str:
    """Return a deterministic 32-digit hex ID derived from ``seed``."""
    return hashlib.sha256(str(seed).encode()).hexdigest()[:32]


def at(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def parse_date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def order(
    order_id: str,
    customer_id: str | None = "c1",
    bought: str | None = None,
    delivered: str | None = None,
    estimated: str | None = None,
    status: str | None = None,
) -> dict:
    timestamps = {PURCHASED: bought, DELIVERED: delivered, ESTIMATED: estimated}
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        **timestamps,
    }


def make_change_record(
    update_id: int,
    changed_at: str,
    row: Mapping,
    kind: str = "upsert",
    received: str | None = None,
) -> dict:
    timestamps = {"changed_at": changed_at, "received_at": received or changed_at}
    return {"update_id": update_id, "change_kind": kind, **timestamps, **row}


def make_landed_file(file_id: int, source_name: str, content: str) -> tuple:
    return (file_id, source_name, "export.csv", "2025-01-05", content)


def create_arrow_table(source: Source, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from dicts or sequences of leading column values.

    Missing columns are null, and timestamps may be given as strings.
    """
    timestamp_columns = {
        column.name for column in source.schema if column.dataType == TIMESTAMP_NTZ
    }
    row_dicts = (
        row if isinstance(row, Mapping) else dict(zip(source.columns, row))
        for row in rows
    )
    typed_rows = [
        {
            name: at(v) if name in timestamp_columns and isinstance(v, str) else v
            for name, v in row.items()
        }
        for row in row_dicts
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(source.schema))


def create_source_df(
    spark: SparkSession, source: Source, *rows: Sequence | Mapping
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(source, rows), source.schema)


def write_tables(folder: Path, tables: Mapping[Source, Iterable]) -> str:
    """Write every source as Parquet and return the directory; omitted sources are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for source in ALL_SOURCES:
        table = create_arrow_table(source, tables.get(source, []))
        pq.write_table(table, folder / f"{source.name}.parquet", row_group_size=2000)
    return str(folder)


def export_csv(spark: SparkSession, source_dir: str, folder: Path) -> str:
    """Export the six mart sources as CSV and return the output directory."""
    for source in MART_SOURCES:
        write_csv(read_table(spark, source_dir, source), f"{folder}/{source.name}.csv")
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for source in ALL_SOURCES:
        connection.read_parquet(f"{folder}/{source.name}.parquet").create_view(
            source.name
        )
    return connection


def query_duckdb(folder: str, statement: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(statement).fetchall()


def parametrize_queries(*cases: tuple[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test with each ``query`` and its reference SQL ``statement``."""
    names = [query.__name__ for query, _ in cases]
    return pytest.mark.parametrize(("query", "statement"), cases, ids=names)


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    rows = result.collect() if isinstance(result, DataFrame) else result

    def sort_key(row: tuple) -> list[tuple]:
        return [(False,) if value is None else (True, value) for value in row]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, ignoring order and allowing a small float tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, statement: str, folder: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``statement``."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(statement)
        actual_schema = [
            (name, _DUCKDB_TYPES[type_name]) for name, type_name in result.dtypes
        ]
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
        assert_same_rows(result, expected.fetchall())


def _is_same(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
