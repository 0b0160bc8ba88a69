"""Helpers for running this package's Python code in Spark worker processes."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martsmith import storage
from martsmith.workspace import new_scratch_path

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to executors once per application, so they need not install it.

    Skipped if the package was submitted as an archive, since the executors already have it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = storage.qualify_path(
        spark, new_scratch_path(spark, _PACKAGE_DIR.name) + ".zip"
    )
    storage.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package and apply ``func`` with ``applyInArrow``. Group sizes must be bounded.

    Groups are expensive to process relative to their size, so partitions are not coalesced.
    """
    ship_package(df.sparkSession)
    repartitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    # Wrap in a lambda: Spark inspects the function signature and would misread that of a partial.
    return repartitioned_df.groupBy(*keys).applyInArrow(
        lambda group: func(group), schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
