"""A mock warehouse connector for testing a deployment without a real warehouse.

It takes the same ``url`` and ``dbtable`` options as JDBC, but ``url`` points to a shared folder.
Tasks write Arrow files there, and each commit lists them in a ``<dbtable>.json`` manifest. Files
from earlier versions remain until the folder is cleaned up manually.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from martsmith import storage
from martsmith.sinks.targets import FORMAT_ENV_VAR, OPTION_PREFIX
from martsmith.workers import ship_package


def register_mock_warehouse(spark: SparkSession, folder: str) -> dict[str, str]:
    """Register the connector and return the environment variables needed to publish to it."""
    ship_package(spark)
    spark.dataSource.register(MockWarehouse)
    # Spark resolves Python data sources via the calling thread's session, which may be unset.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    url = storage.qualify_path(spark, folder)
    return {FORMAT_ENV_VAR: MockWarehouse.name(), f"{OPTION_PREFIX}URL": url}


class MockWarehouse(DataSource):
    def schema(self) -> StructType:
        return StructType.fromJson(_read_table_metadata(self._table())["schema"])

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self._table())

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if not overwrite:
            raise ValueError("tables can only be replaced whole")
        return _Writer(self._table(), schema)

    def _table(self) -> str:
        return f"{self.options['url']}/{self.options['dbtable']}"


@dataclass
class _CommitMessage(WriterCommitMessage):
    files: list[str]


@dataclass
class _Writer(DataSourceArrowWriter):
    table: str
    schema: StructType

    def write(self, batches: Iterator[pa.RecordBatch]) -> _CommitMessage:
        if (first := next(batches, None)) is None:
            return _CommitMessage([])
        path = f"{self.table}-{uuid.uuid4().hex}.arrow"
        with _open_output_stream(path) as file, pa.ipc.new_stream(
            file, first.schema
        ) as stream:
            for batch in chain([first], batches):
                stream.write_batch(batch)
        return _CommitMessage([path])

    def commit(self, messages: list[_CommitMessage]) -> None:
        files = [path for message in messages for path in message.files]
        with _open_output_stream(f"{self.table}.json") as file:
            file.write(
                json.dumps({"schema": self.schema.jsonValue(), "files": files}).encode()
            )


@dataclass
class _Reader(DataSourceReader):
    table: str

    def partitions(self) -> list[InputPartition]:
        return [
            InputPartition(path) for path in _read_table_metadata(self.table)["files"]
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition:
            with _open_input_stream(partition.value) as file:
                yield from pa.ipc.open_stream(file)


def _read_table_metadata(table: str) -> dict:
    with _open_input_stream(f"{table}.json") as file:
        return json.loads(file.read())


def _open_input_stream(path: str) -> pa.NativeFile:
    file_system, location = storage.resolve_arrow_path(path)
    return file_system.open_input_stream(location)


def _open_output_stream(path: str) -> pa.NativeFile:
    file_system, location = storage.resolve_arrow_path(path)
    file_system.create_dir(location.rpartition("/")[0])
    return file_system.open_output_stream(location)
