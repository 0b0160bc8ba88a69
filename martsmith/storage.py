"""File system operations that Spark's reader and writer do not provide.

These use the Hadoop FileSystem API, so paths may refer to local disk, HDFS or object storage.
"""

from contextlib import closing
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a result of ``qualify_path``.

    Use this instead of ``resolve_hadoop_path`` in Python workers, which have no Hadoop client.
    """
    scheme, _, rest = path.partition(":/")
    if not rest:
        return fs.LocalFileSystem(), path
    # Hadoop does not URL-encode paths and uses its own scheme (s3a) for S3.
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest, '/:@')}"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so that it resolves the same way on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return a sorted list of the paths matching ``pattern``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        match.getPath().toString()
        for match in file_system.globStatus(hadoop_path) or []
    )


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under the paths matching ``pattern``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)
