"""Load landed exports into typed tables. Invalid records are quarantined and do not fail a load."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull

from martsmith.sinks.folders import (
    append_batch,
    list_committed_batches,
    read_batches,
    store,
)
from martsmith.sources.landing import (
    REASONS,
    validate_records,
    read_landed_files,
    cast_to_source_schema,
)
from martsmith.sources.schemas import (
    LONG,
    MART_SOURCES,
    ORDERS,
    REVIEWS,
    TEXT,
    Source,
    build_schema,
)
from martsmith.workspace import cached, materialize, resolve_output_dir, scratch_scope

log = logging.getLogger(__name__)

QUARANTINE_COLUMNS = (
    "file_id",
    "source_name",
    "file_name",
    "position",
    "reason",
    "record",
)
LOADED = "loaded"
LEDGER_SCHEMA = build_schema(
    file_id=LONG, source_name=TEXT, **dict.fromkeys([LOADED, *REASONS], LONG)
)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return records with a rejection ``reason``, with the columns needed to find and fix them."""
    return validated_df.filter(col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def select_valid_records(validated_df: DataFrame, source: Source) -> DataFrame:
    """Return lineage columns and typed values for the ``source`` records with no ``reason``."""
    lineage_columns = [
        name
        for name in validated_df.columns
        if name not in ("record", "values", "reason")
    ]
    valid_df = validated_df.filter(
        (col("source_name") == source.name) & isnull("reason")
    )
    return valid_df.select(*lineage_columns, *cast_to_source_schema(source))


@contextmanager
def screened(
    files: DataFrame, source: Source, out_dir: str, id_columns: int = 1
) -> Iterator[DataFrame]:
    """Quarantine the invalid records of one source and yield the valid ones.

    The files are parsed once for both outputs. The quarantine is ``<out_dir>/quarantine/<source>``.
    """
    with cached(validate_records(files, [source], id_columns)) as validated_df:
        store(rejected(validated_df), f"{out_dir}/quarantine/{source.name}")
        yield select_valid_records(validated_df, source)


def load_source(files: DataFrame, source: Source, out_dir: str) -> DataFrame:
    """Overwrite ``<out_dir>/<source>`` with the source's valid records and their file IDs."""
    with screened(files, source, out_dir) as valid_df:
        return store(
            valid_df.select("file_id", *source.columns), f"{out_dir}/{source.name}"
        )


def load_new_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Incrementally load new files into the six typed tables and the quarantine in ``out_dir``.

    Returns the ledger, which counts records by outcome for every file loaded so far. Each run
    appends one batch to all tables and commits the ledger last. If a run fails before that commit,
    the next run retries with the same batch ID. A run without new files adds nothing.
    """
    spark = files.sparkSession
    ledger_path = f"{out_dir}/ledger"
    batch_id = max(list_committed_batches(spark, ledger_path), default=-1) + 1
    loaded_file_ids = read_batches(spark, ledger_path, LEDGER_SCHEMA).select("file_id")
    new_files = files.join(loaded_file_ids, "file_id", "left_anti")
    if batch_id and new_files.isEmpty():
        log.info("no new files")
    else:
        with scratch_scope(spark):
            _load_batch(new_files, out_dir, batch_id)
    return read_batches(spark, ledger_path, LEDGER_SCHEMA)


def _load_batch(files: DataFrame, out_dir: str, batch_id: int) -> None:
    validated_df = materialize(
        validate_records(files, MART_SOURCES).select(*QUARANTINE_COLUMNS, "values")
    )
    for source in MART_SOURCES:
        log.info("loading %s, batch %d", source.name, batch_id)
        valid_df = select_valid_records(validated_df, source)
        append_batch(
            valid_df.select("file_id", *source.columns),
            f"{out_dir}/{source.name}",
            batch_id,
        )
    append_batch(rejected(validated_df), f"{out_dir}/quarantine", batch_id)

    record_counts = validated_df.groupBy("file_id").agg(
        count_if(isnull("reason")).alias(LOADED),
        *(count_if(col("reason") == reason).alias(reason) for reason in REASONS),
    )
    ledger = (
        files.select("file_id", "source_name")
        .join(record_counts, "file_id", "left")
        .fillna(0)
    )
    append_batch(ledger, f"{out_dir}/ledger", batch_id)


def csv_sources_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the landed files of all six sources and return record counts per file and outcome."""
    return load_new_files(
        read_landed_files(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def csv_orders_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load landed order exports as typed rows, tolerating header drift and malformed records."""
    return load_source(
        read_landed_files(spark, data_dir), ORDERS, resolve_output_dir(spark, out_dir)
    )


def csv_reviews_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load landed review exports as typed rows, preserving comment text exactly."""
    return load_source(
        read_landed_files(spark, data_dir), REVIEWS, resolve_output_dir(spark, out_dir)
    )
