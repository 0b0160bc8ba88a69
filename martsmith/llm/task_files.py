"""Task-level I/O for custom file formats on storage shared by all executors.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits only
one attempt's rows, so the resulting table, the *manifest*, lists exactly the completed files.
Orphan files from failed or speculative attempts are not in any manifest and are never read.
"""

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from martsmith import storage
from martsmith.workers import get_shuffle_partitions


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file in ``folder`` and return its name and output stream."""
    name = f"{uuid.uuid4().hex}{suffix}"
    file_system, location = storage.resolve_arrow_path(folder)
    file_system.create_dir(location)
    return name, file_system.open_output_stream(
        f"{location}/{name}", None, buffer_size=1 << 20
    )


def open_stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reads, inferring compression from its extension."""
    file_system, location = storage.resolve_arrow_path(path)
    return file_system.open_input_stream(location)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, location = storage.resolve_arrow_path(path)
    return file_system.open_input_file(location)


def commit_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Run the job that writes ``files`` and save the manifest. Fails if one already exists."""
    files.write.mode("errorifexists").parquet(f"{folder}/manifest")
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest in ``folder`` and add each file's fully qualified ``path``."""
    path = concat(lit(f"{storage.qualify_path(spark, folder)}/"), "name")
    return spark.read.parquet(f"{folder}/manifest").withColumn("path", path)


def spread(files: DataFrame) -> DataFrame:
    """Repartition manifest rows by ``path`` to distribute the files across tasks."""
    return files.repartitionByRange(get_shuffle_partitions(files.sparkSession), "path")
