"""Well-formed CSV sources (RFC 4180, with a header) stored as ``<folder>/<table>.csv``.

Each source is parsed once into a typed scratch table of the requested columns, with parallelism
that scales with its size. It is fully validated before any job reads it.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    left,
    lit,
    lower,
    min_by,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from martsmith.functions.parsing import matches_type
from martsmith.sources.csv_records import (
    MalformedCsvError,
    read_file_lines,
    assemble_records,
    with_line_numbers,
    strip_line_endings,
)
from martsmith.sources.csv_syntax import (
    ends_in_quotes,
    split_fields,
    unquoted,
    split_raw_fields,
)
from martsmith.sources.schemas import TEXT, Source
from martsmith.workspace import materialize, observe_metrics

_WRITE_OPTIONS = {
    # CSV escapes quotes only by doubling them. By default Spark also treats backslash as an escape.
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Gzip is not splittable, so write compressed exports as multiple files to allow parallel reads.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "250000"}
_MAX_PREVIEW_CHARS = 200
_BAD_HEADER = "the header differs or is repeated"
_UNCLOSED_QUOTE = "a quote is not closed"


@dataclass(frozen=True)
class CsvFolder:
    """A job's input directory, where each CSV source is a file or a directory of files.

    ``locations`` overrides the path of individual tables, keyed by table name. With
    ``infer_types``, column types are inferred from the data instead of the declared schemas.
    """

    path: str
    locations: Mapping[str, str] = field(default_factory=dict)
    infer_types: bool = False

    def location(self, source: Source) -> str:
        return self.locations.get(source.name, f"{self.path}/{source.name}.csv")

    def read(self, spark: SparkSession, source: Source) -> DataFrame:
        path = self.location(source)
        has_free_text = bool(source.free_text)
        if self.infer_types:
            return infer_csv(spark, path, has_free_text)
        return read_csv(spark, path, source.schema, has_free_text)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    expect_multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a common header using ``schema``, or as strings if it is ``None``.

    Columns are matched by name, ignoring order and case. Columns not in the schema are dropped,
    and a column missing from the files only fails jobs that use it. Unquoted empty fields are null.
    A field count that differs from the header, a value that cannot be cast, or a missing or
    repeated header raises ``MalformedCsvError``; use ``martsmith.ingest`` for dirty exports.

    The first pass assumes one record per line, and the input is reparsed if any line ends inside
    quotes. ``expect_multiline`` skips that pass and does not affect the result.
    """
    lines = read_file_lines(spark, path)
    header = _read_header(lines, path)
    schema = schema or StructType([StructField(name, TEXT) for name in header])
    if not expect_multiline:
        parsed, expect_multiline = _parse(lines, header, schema)
    if expect_multiline:
        records = assemble_records(with_line_numbers(lines)).withColumn("block", lit(0))
        parsed, _ = _parse(records, header, schema)
    _raise_first_error(parsed)
    return parsed.filter("NOT _is_header").drop(
        "_file", "_block", "_line", "_is_header", "_fault"
    )


def infer_csv(
    spark: SparkSession, path: str, expect_multiline: bool = False
) -> DataFrame:
    """Read CSV files, inferring each column's type as the first that matches all of its values.

    Inference takes an extra pass and strips leading zeros from zip prefixes. Prefer ``read_csv``.
    """
    raw = read_csv(spark, path, None, expect_multiline)

    def infer_type(text: Column) -> Column:
        has_date_prefix = matches_type(left(text, lit(10)), "date")
        checks = {
            name: text.try_cast(name).isNotNull()
            for name in ("int", "bigint", "double")
        } | {
            "date": matches_type(text, "date"),
            "timestamp_ntz": has_date_prefix
            & text.try_cast("timestamp_ntz").isNotNull(),
            "boolean": lower(text).isin("true", "false"),
        }
        all_match = {
            name: bool_and(when(text != "", check)) for name, check in checks.items()
        }
        return coalesce(
            *(when(check, name) for name, check in all_match.items()), lit("string")
        )

    renamed = raw.toDF(*(f"c{index}" for index in range(len(raw.columns))))
    types = renamed.agg(
        *(infer_type(renamed[name]) for name in renamed.columns)
    ).first()
    typed = (
        renamed[name].try_cast(type_name)
        for name, type_name in zip(renamed.columns, types)
    )
    return renamed.select(*typed).toDF(*raw.columns)


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write ``df`` as CSV that round-trips through ``read_csv``, preserving whitespace."""
    options = _WRITE_OPTIONS | (_GZIP_OPTIONS if compressed else {})
    df.write.options(**options).csv(path, header=True, mode="overwrite")


def _read_header(lines: DataFrame, path: str) -> list[str]:
    """Read column names from any one file's header, which is almost always in its first block."""
    candidates = strip_line_endings(lines).withColumn(
        "names", split_fields(col("text"))
    )
    header = (
        candidates.filter("block = 0").first()
        or candidates.orderBy("block", "line").first()
    )
    if not header:
        raise MalformedCsvError(f"{path} has no header")
    if len({name.lower() for name in header.names}) < len(header.names):
        raise MalformedCsvError(f"{path} names a column twice: {header.names}")
    return header.names


def _parse(
    records: DataFrame, header: list[str], schema: StructType
) -> tuple[DataFrame, bool]:
    """Return the materialized values and errors, and whether any record has an unclosed quote."""
    # Emit the fields from a generator so that Spark splits each record only once.
    tokenized = strip_line_endings(records).select(
        "*", explode(array(split_raw_fields(col("text")))).alias("fields")
    )
    raw_fields = {
        name.lower(): get("fields", index) for index, name in enumerate(header)
    }
    errors = [when(size("fields") != len(header), f"not {len(header)} fields")]
    values = []
    for column in (column for column in schema if column.name.lower() in raw_fields):
        text = when(
            raw_fields[column.name.lower()] != "",
            unquoted(raw_fields[column.name.lower()]),
        )
        value = text.try_cast(column.dataType)
        values.append(value.alias(column.name))
        if column.dataType != TEXT:
            cast_error = f"{column.name} is no {column.dataType.simpleString()}"
            errors.append(when(value.isNull() & (text != ""), cast_error))

    names = lit(list(raw_fields))
    first_field_matches = lower(unquoted(get("fields", 0))) == names[0]
    preview = left("text", lit(_MAX_PREVIEW_CHARS))
    parsed = tokenized.select(
        *values,
        *(col(name).alias(f"_{name}") for name in ("file", "block", "line")),
        (first_field_matches & (split_fields(lower("text")) == names)).alias(
            "_is_header"
        ),
        when(ends_in_quotes(col("text")), _UNCLOSED_QUOTE)
        .otherwise(concat(coalesce(*errors), lit(" in: "), preview))
        .alias("_fault"),
    )
    observed, observation = observe_metrics(
        parsed, open=count_if(col("_fault") == _UNCLOSED_QUOTE)
    )
    return materialize(observed, dense=True), observation.get["open"] > 0


def _raise_first_error(parsed: DataFrame) -> None:
    """Raise unless every file has exactly one header, at the start, and no invalid records."""
    block_stats = parsed.groupBy("_file", "_block", "_is_header").agg(
        F.min("_line").alias("line"),
        count("*").alias("rows"),
        count("_fault").alias("faults"),
    )
    is_header = col("_is_header")
    starts_with_header = min_by(is_header, struct("_block", "line"))
    file_stats = block_stats.groupBy("_file").agg(
        (starts_with_header & (F.sum(when(is_header, col("rows"))) == 1)).alias(
            "has_header"
        ),
        bool_or(~is_header & (col("faults") > 0)).alias("has_faults"),
    )
    if (
        invalid_file := file_stats.filter("has_faults OR NOT has_header")
        .orderBy("_file")
        .first()
    ):
        records = parsed.filter((col("_file") == invalid_file["_file"]) & ~is_header)
        error = (
            records.agg(F.min("_fault")).first()[0]
            if invalid_file.has_header
            else _BAD_HEADER
        )
        raise MalformedCsvError(f"{invalid_file['_file']}: {error}")
