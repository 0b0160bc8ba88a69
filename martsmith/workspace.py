"""Materialize intermediate results to shared storage so they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Concatenate, ParamSpec
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.util import inheritable_thread_target

from martsmith import storage

# Unlike the default codec, zstd compresses hex-encoded IDs to half their size.
HIGH_COMPRESSION_CODEC = "zstd"

_Options = ParamSpec("_Options")
_scope: ContextVar[list[str]] = ContextVar("scratch_paths")
_materialized_tables: WeakSet[DataFrame] = WeakSet()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _create_local_root()


@functools.cache
def _create_local_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='martsmith-')}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch path for the job's tables."""
    return out_dir or new_scratch_path(spark, "tables")


def materialize(
    rows: DataFrame, session: SparkSession | None = None, dense: bool = False
) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, using ``session`` if given.

    This computes the rows once and truncates their lineage. Unlike a checkpoint, it also gives
    Spark accurate size statistics and allows downstream column pruning. ``dense`` enables
    stronger compression, which is worthwhile for large tables that consist mostly of IDs.
    """
    spark = session or rows.sparkSession
    codec = HIGH_COMPRESSION_CODEC if dense else None
    return _write_scratch_table(
        rows, spark, new_scratch_path(spark, "scratch"), _scope.get([]), codec
    )


def materialize_if_needed(
    rows: DataFrame, session: SparkSession | None = None
) -> DataFrame:
    """Materialize ``rows`` unless it is already a scratch table."""
    return rows if rows in _materialized_tables else materialize(rows, session)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to ``rows``, to be computed during the next action."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return materialize(observed_df), observation.get


class IterationCheckpointer:
    """Checkpoint the state of an iterative algorithm, deleting the previous checkpoint each time."""

    def __init__(self) -> None:
        self._newest: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        previous_path, self._newest = self._newest, new_scratch_path(spark, "scratch")
        checkpoint_df = _write_scratch_table(rows, spark, self._newest, _scope.get([]))
        if previous_path:
            _delete_scratch_table(spark, previous_path)
        return checkpoint_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit."""
    scratch_paths: list[str] = []
    token = _scope.set(scratch_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in scratch_paths:
            _delete_scratch_table(spark, path)


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a thread pool submit function that propagates the scratch scope and job properties.

    Running independent steps concurrently improves cluster utilization. Waits for all on exit.
    """
    with ThreadPoolExecutor() as pool:

        def submit(func: Callable, *args) -> Future:
            thread_target = inheritable_thread_target(spark)(func)
            return pool.submit(copy_context().run, thread_target, *args)

        yield submit


def frees_scratch(
    operator: Callable[Concatenate[DataFrame, _Options], DataFrame],
) -> Callable[Concatenate[DataFrame, _Options], DataFrame]:
    """Decorate ``operator`` to materialize its result and delete its intermediate scratch tables."""

    @functools.wraps(operator)
    def wrapper(
        rows: DataFrame, *args: _Options.args, **kwargs: _Options.kwargs
    ) -> DataFrame:
        spark = rows.sparkSession
        outer_scope = _scope.get([])
        with scratch_scope(spark):
            result_df = operator(rows, *args, **kwargs)
            return _write_scratch_table(
                result_df, spark, new_scratch_path(spark, "scratch"), outer_scope
            )

    return wrapper


def _write_scratch_table(
    rows: DataFrame,
    spark: SparkSession,
    path: str,
    scope: list[str],
    codec: str | None = None,
) -> DataFrame:
    rows.write.mode("errorifexists").parquet(path, compression=codec)
    scope.append(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_tables.add(materialized_df)
    return materialized_df


def _delete_scratch_table(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block without truncating their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
