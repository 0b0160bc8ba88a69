"""Parse and validate landed CSV exports, stored as one complete file per ``landing_files`` row.

Each file has its own header and may contain malformed records. Spark's CSV reader assumes one
header for all files and does not expose a record's field count, so the content is parsed with
Spark's string functions instead. Parsing follows RFC 4180; byte-order marks and empty lines are
skipped, and whitespace is preserved.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    exists,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from martsmith.functions.parsing import matches_type
from martsmith.sources.csv_syntax import BYTE_ORDER_MARK, RECORD_PATTERN, split_fields
from martsmith.sources.schemas import LANDING_FILES, TEXT, Source
from martsmith.sources.tables import read_table

WRONG_WIDTH = "wrong_width"
MISSING_ID = "missing_id"
BAD_VALUE = "bad_value"
REASONS = (WRONG_WIDTH, MISSING_ID, BAD_VALUE)

# Sort key for the versions of a record; the highest value is the latest version.
ARRIVAL_ORDER = ("arrived_at", "file_id", "position")


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landing table, repartitioning it if it has too few input files to use all cores.

    Parsing an export is far more expensive than shuffling it.
    """
    files = read_table(spark, folder, LANDING_FILES)
    if len(files.inputFiles()) < spark.sparkContext.defaultParallelism:
        return files.repartition("file_id")
    return files


def lookup_by_source(
    sources: Sequence[Source], get_value: Callable[[Source], object]
) -> Column:
    """Return ``get_value(source)`` as a literal for the source named by ``source_name``."""
    return coalesce(
        *(when(col("source_name") == s.name, lit(get_value(s))) for s in sources)
    )


def parse_header_names() -> Column:
    """Return the lowercase names in a file's first record, or an empty array for an empty file."""
    header = regexp_extract(_strip_bom(), RECORD_PATTERN, 0)
    return flatten(transform(array_remove(array(lower(header)), ""), split_fields))


def split_records(files: DataFrame) -> DataFrame:
    """Explode each file into one row per record, including the header record.

    ``content`` is replaced by the file's ``header`` and the record's zero-based ``position``, raw
    text (``record``) and ``fields``. The records are emitted by a generator, so downstream filters
    cannot cause Spark to split a record more than once.
    """
    records = transform(
        regexp_extract_all(_strip_bom(), lit(RECORD_PATTERN), 0),
        lambda text, i: struct(
            i.alias("position"),
            text.alias("record"),
            split_fields(text).alias("fields"),
        ),
    )
    return (
        files.withColumn("header", parse_header_names())
        .select("*", inline(records))
        .drop("content")
    )


def has_header_width() -> Column:
    return size("fields") == size("header")


def text_under(name: Column) -> Column:
    """Look up a field by header ``name``; return null if the field is missing or empty."""
    return nullif(
        get("fields", array_position("header", name).cast("int") - 1), lit("")
    )


def validate_records(
    files: DataFrame, sources: Sequence[Source], num_id_columns: int = 1
) -> DataFrame:
    """Apply ``validate_fields`` to the non-header records of all exports of ``sources``."""
    exports = files.filter(col("source_name").isin([source.name for source in sources]))
    return validate_fields(
        split_records(exports).filter("position > 0"), sources, num_id_columns
    )


def validate_fields(
    records: DataFrame, sources: Sequence[Source], num_id_columns: int = 1
) -> DataFrame:
    """Validate each record's ``fields`` against the schema for its ``source_name``.

    ``values`` holds the result of ``text_under`` for each source column; the first
    ``num_id_columns`` are required. ``reason`` is the first of ``REASONS`` that applies, or null
    for a valid record. The raw text is retained only for invalid records.

    The checks run over the ``values`` array. Per-column expressions would generate a method too
    large for the JVM to optimise and run several times slower.
    """

    def is_type_mismatch(text: Column, type_name: Column) -> Column:
        data_types = {
            field.dataType for source in sources for field in source.schema
        } - {TEXT}
        type_names = sorted(data_type.simpleString() for data_type in data_types)
        mismatches = (
            when(type_name == name, ~matches_type(text, name)) for name in type_names
        )
        return coalesce(*mismatches, lit(False))

    types = lookup_by_source(
        sources, lambda s: [field.dataType.simpleString() for field in s.schema]
    )
    reason = (
        when(~has_header_width(), WRONG_WIDTH)
        .when(
            exists(F.slice("values", 1, num_id_columns), lambda text: text.isNull()),
            MISSING_ID,
        )
        .when(
            array_contains(zip_with("values", types, is_type_mismatch), True), BAD_VALUE
        )
    )
    values = transform(
        lookup_by_source(sources, lambda source: source.columns), text_under
    )
    return (
        records.withColumn("values", values)
        .withColumn("reason", reason)
        .withColumn("record", when(isnotnull("reason"), col("record")))
        .drop("fields")
    )


def cast_to_source_schema(source: Source) -> list[Column]:
    """Cast ``values`` to the columns of ``source``. Expects validated records with no ``reason``."""
    return [
        get("values", index).try_cast(column.dataType).alias(column.name)
        for index, column in enumerate(source.schema)
    ]


def _strip_bom() -> Column:
    return ltrim("content", lit(BYTE_ORDER_MARK))
