"""Load a CSV export that is too large for a single task and has multiline quoted fields.

Records are validated with the same rules as landed exports. The result is independent of the
file size and split boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from martsmith.ingest.loads import select_valid_records, rejected
from martsmith.sinks.folders import store
from martsmith.sources.csv_records import (
    split_blocks_into_lines,
    read_file_lines,
    assemble_records,
    with_line_numbers,
    strip_line_endings,
)
from martsmith.sources.csv_syntax import split_fields
from martsmith.sources.landing import validate_fields
from martsmith.sources.schemas import REVIEW_EXPORT, REVIEWS, Source
from martsmith.sources.tables import read_table
from martsmith.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_dir,
    scratch_scope,
)


def load_export_file(
    spark: SparkSession, path: str, source: Source, out_dir: str
) -> DataFrame:
    """Overwrite ``<out_dir>/<source>`` with the valid records from ``path`` and return them.

    Invalid records are written to ``<out_dir>/quarantine/<source>`` with their rejection reason,
    raw text and ``position`` (zero-based starting line number).
    """
    lines = read_file_lines(spark, path)
    if len(lines.inputFiles()) > 1:
        raise ValueError(f"{path} is more than one file")
    with scratch_scope(spark):
        return _load(with_line_numbers(lines), source, out_dir)


def load_export_blocks(blocks: DataFrame, source: Source, out_dir: str) -> DataFrame:
    """Like ``load_export_file``, for a file stored as ``content`` blocks keyed by ``block_id``."""
    with scratch_scope(blocks.sparkSession):
        return _load(
            materialize(split_blocks_into_lines(blocks, f"{source.name}.csv")),
            source,
            out_dir,
        )


def _load(lines: DataFrame, source: Source, out_dir: str) -> DataFrame:
    records = strip_line_endings(assemble_records(lines))
    records, metrics = materialize_with_metrics(
        records, header=F.min(struct("line", "text"))
    )
    header_line, header = metrics["header"] or (0, "")
    parsed = records.filter(col("line") > header_line).select(
        lit(None).cast("long").alias("file_id"),
        lit(source.name).alias("source_name"),
        col("file").alias("file_name"),
        col("line").alias("position"),
        col("text").alias("record"),
        split_fields(lit(header.lower())).alias("header"),
        split_fields(col("text")).alias("fields"),
    )
    validated = materialize(validate_fields(parsed, [source]).drop("header"))
    store(rejected(validated), f"{out_dir}/quarantine/{source.name}")
    return store(
        select_valid_records(validated, source).select(*source.columns),
        f"{out_dir}/{source.name}",
    )


def csv_large_file_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file: str | None = None,
) -> DataFrame:
    """Load a large reviews export from ``file`` if given, otherwise from the stored blocks."""
    out_dir = resolve_output_dir(spark, out_dir)
    if file:
        return load_export_file(spark, file, REVIEWS, out_dir)
    return load_export_blocks(
        read_table(spark, data_dir, REVIEW_EXPORT), REVIEWS, out_dir
    )
