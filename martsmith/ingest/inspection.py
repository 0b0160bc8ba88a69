"""Data profiling reports for landed exports, run before loading."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    to_date,
    when,
    zeroifnull,
)

from martsmith.functions.dates import DATE_PATTERN, TIME_PATTERN
from martsmith.functions.orders import DELIVERED, ESTIMATED, PURCHASED
from martsmith.functions.parsing import matches_datetime_pattern, matches_type
from martsmith.operators.calendar import forward_fill_daily
from martsmith.sources.landing import (
    has_header_width,
    parse_header_names,
    lookup_by_source,
    read_landed_files,
    split_records,
    text_under,
)
from martsmith.sources.schemas import LANDING_FILES, MART_SOURCES, ORDERS
from martsmith.sources.tables import read_table

# Candidate types for schema inference, narrowest first. Maps reported name to Spark SQL type.
_CANDIDATE_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
}


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return files whose headers have missing, extra or reordered columns versus their schema."""
    expected_names = lookup_by_source(MART_SOURCES, lambda source: source.columns)
    actual = col("found")
    expected = col("expected")
    is_reordered = array_intersect(actual, expected) != array_intersect(
        expected, actual
    )
    return (
        files.withColumns({"found": parse_header_names(), "expected": expected_names})
        .filter(actual != expected)
        .select(
            "file_id",
            "source_name",
            array_except(expected, actual).alias("missing_columns"),
            array_except(actual, expected).alias("extra_columns"),
            is_reordered.alias("reordered"),
        )
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    ``loses_zeros`` flags integer columns with leading zeros, such as zip code prefixes.
    """
    cells = (
        split_records(files)
        .filter(has_header_width())
        .select(
            "file_id", "source_name", "position", inline(arrays_zip("header", "fields"))
        )
    )
    # Keep header cells as nulls so that columns with no data rows still appear in the output.
    value = when((col("position") > 0) & (col("fields") != ""), col("fields"))
    column_stats = (
        cells.withColumns({"column_name": col("header"), "value": value})
        .groupBy("file_id", "column_name", "source_name")
        .agg(
            count("value").alias("value_count"),
            bool_or(col("value").rlike("^0[0-9]")).alias("zero_padded"),
            *(
                bool_and(matches_type(col("value"), sql_type)).alias(f"fits_{name}")
                for name, sql_type in _CANDIDATE_TYPES.items()
            ),
        )
    )
    matching_types = (when(col(f"fits_{name}"), name) for name in _CANDIDATE_TYPES)
    return column_stats.select(
        "file_id",
        "column_name",
        "source_name",
        "value_count",
        coalesce(*matching_types, lit("string")).alias("inferred_type"),
        coalesce(col("fits_bigint") & col("zero_padded"), lit(False)).alias(
            "loses_zeros"
        ),
    )


def compute_date_pattern_coverage(files: DataFrame) -> DataFrame:
    """Compute parse statistics per order timestamp column for the marts' two strict patterns."""

    def build_parse_stats(column: str, pattern: str) -> Column:
        is_parsable = matches_datetime_pattern(col(column), pattern)
        parsed_date = when(is_parsable, col(column).try_cast("date"))
        return struct(
            lit(column).alias("column_name"),
            lit(pattern).alias("pattern"),
            count_if(is_parsable).alias("parsed"),
            count_if(~is_parsable).alias("refused"),
            count_if(isnull(column)).alias("missing"),
            F.min(parsed_date).alias("first_date"),
            F.max(parsed_date).alias("last_date"),
        )

    timestamp_columns = (PURCHASED, DELIVERED, ESTIMATED)
    patterns = (DATE_PATTERN, TIME_PATTERN)
    stats = [
        build_parse_stats(name, pattern)
        for name in timestamp_columns
        for pattern in patterns
    ]
    return (
        split_records(files.filter(col("source_name") == ORDERS.name))
        .filter((col("position") > 0) & has_header_width())
        .select(*(text_under(lit(name)).alias(name) for name in timestamp_columns))
        .agg(array(*stats).alias("outcomes"))
        .select(inline("outcomes"))
    )


def summarise_daily_arrivals(files: DataFrame) -> DataFrame:
    """Compute total, resent and empty file counts and total bytes per source and day.

    Each source has a row for every day from its first file to the latest file of any source, so
    days with no arrivals show as zeros. A resent file has the name and content of an earlier one.
    """
    file_window = Window.partitionBy("source_name", "file_name", "digest")
    is_first_day = col("day") == F.min("day").over(file_window)
    file_count, size = col("count"), col("size")
    metrics = {
        "file_count": file_count,
        "resent_files": file_count - col("originals"),
        "empty_files": when(size == 0, file_count),
        "content_bytes": file_count * size,
    }
    daily_totals = (
        files.groupBy(
            "source_name",
            "file_name",
            sha2("content", 256).alias("digest"),
            octet_length("content").alias("size"),
            to_date("arrived_at").alias("day"),
        )
        .count()
        .withColumn("originals", is_first_day.cast("int"))
        .groupBy("source_name", "day")
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
    )
    end_date = files.agg(F.max(to_date("arrived_at"))).scalar()
    has_arrivals = col("arrival_date") == col("day")
    return forward_fill_daily(
        daily_totals, ["source_name"], "day", "arrival_date", until=end_date
    ).select(
        "source_name",
        "arrival_date",
        *(zeroifnull(when(has_arrivals, col(name))).alias(name) for name in metrics),
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed files whose headers do not match the expected columns."""
    return detect_header_drift(read_table(spark, data_dir, LANDING_FILES))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landed file from all of its values."""
    return infer_column_types(read_landed_files(spark, data_dir))


def strict_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many landed order timestamps each of the two date patterns would reject."""
    return compute_date_pattern_coverage(read_landed_files(spark, data_dir))


def landing_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed files per source and day, including days without files and duplicate files."""
    return summarise_daily_arrivals(read_table(spark, data_dir, LANDING_FILES))
