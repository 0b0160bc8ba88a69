"""Assemble lines into CSV records, supporting multiline quoted fields in files of any size.

Spark's CSV reader can either handle quoted line breaks or split a file across tasks, but not both.
Its text reader does split files, and most lines are already complete records. Only the few lines
that open or close a quoted field are sorted here, and only the lines between them are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from martsmith.operators.running import sum_before, with_running_aggregates
from martsmith.operators.sieve import bloom_filter_join
from martsmith.sources.csv_syntax import BYTE_ORDER_MARK, ends_in_quotes
from martsmith.workspace import materialize, materialize_with_metrics


class MalformedCsvError(ValueError):
    """Raised when a source does not match the expected CSV format."""


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``file`` and ``text``. Sorting by ``block``, then ``line`` gives file order."""
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Assign zero-based line numbers per file to the output of ``read_file_lines``.

    The input is materialized first because a second scan could produce different splits.
    """
    materialized = materialize(lines, dense=True)
    blocks = materialized.groupBy("file", "block").agg(
        count("*").alias("lines"), F.min("line").alias("first")
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("file").orderBy("block"))
    offset = (cumulative_lines - col("lines") - col("first")).alias("shift")
    # Safe to broadcast: one row per input split, no more than Spark holds to plan the scan.
    joined = materialized.join(
        broadcast(blocks.select("file", "block", offset)), ["file", "block"]
    )
    return joined.select("file", (col("line") + col("shift")).alias("line"), "text")


def split_blocks_into_lines(blocks: DataFrame, file_name: str) -> DataFrame:
    """Split one file, stored as ``content`` blocks ordered by ``block_id``, into numbered lines."""
    newline_count = regexp_count("content", lit(r"\n"))
    with_offsets = with_running_aggregates(
        blocks.select("block_id", "content", newline_count.alias("line_ends")),
        [],
        ["block_id"],
        first=sum_before(col("line_ends")),
    )
    fragments = with_offsets.select(
        "*", posexplode(split("content", r"\n")).alias("nth", "text")
    )
    fragments = fragments.withColumn("line", col("first") + col("nth"))
    is_complete_line = (col("nth") > 0) & (col("nth") < col("line_ends"))
    reassembled = _concatenate(
        fragments.filter(~is_complete_line), ["line"], "block_id", ""
    )
    without_bom = regexp_replace("text", rf"\A{BYTE_ORDER_MARK}", "")
    return reassembled.union(
        fragments.filter(is_complete_line).select("line", "text")
    ).select(
        lit(file_name).alias("file"),
        "line",
        when(col("line") == 0, without_bom).otherwise(col("text")).alias("text"),
    )


def assemble_records(lines: DataFrame, lines_per_page: int = 1 << 20) -> DataFrame:
    """Merge numbered lines into records, each identified by its first line number.

    An unclosed quote raises ``MalformedCsvError`` without collecting the lines that follow it.
    Lines are sorted in pages of ``lines_per_page``; the page size does not affect the result.
    """
    unclosed = F.min(when(isnull("last"), struct("file", "first")))
    spans, metrics = materialize_with_metrics(
        _find_multiline_records(lines, lines_per_page), unclosed=unclosed
    )
    if span := metrics["unclosed"]:
        raise MalformedCsvError(
            f"{span.file}: the quote opened in line {span.first + 1} is never closed"
        )

    join_key = struct("file", "line").alias("place")
    span_lines = spans.select("*", explode(sequence("first", "last")).alias("line"))
    tagged = bloom_filter_join(
        lines.select("*", join_key),
        span_lines.select(join_key, "first"),
        "place",
        "left",
    )
    multiline = _concatenate(
        tagged.filter(isnotnull("first")), ["file", "first"], "line", "\n"
    )
    return (
        tagged.filter(isnull("first")).select("file", "line", "text").union(multiline)
    )


def strip_line_endings(records: DataFrame) -> DataFrame:
    """Strip the trailing carriage return left by CRLF line endings and drop empty lines."""
    text = col("text")
    stripped = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return records.filter(~text.isin("", "\r")).withColumn("text", stripped)


def _find_multiline_records(lines: DataFrame, lines_per_page: int) -> DataFrame:
    """Return the ``file`` and the ``first`` and ``last`` line numbers of each multiline record.

    Whether a line ends inside quotes depends on its initial quote state. That state is propagated
    within each page and then across pages, so no single task has to scan an entire file.
    """
    text, page_keys = col("text"), ["file", "page"]
    transitions = lines.filter(text.contains('"')).select(
        "file",
        floor(col("line") / lines_per_page).alias("page"),
        "line",
        ends_in_quotes(text).alias("from_outside"),
        ends_in_quotes(concat(lit('"'), text)).alias("from_inside"),
    )
    page_window = Window.partitionBy(page_keys).orderBy("line")
    file_window = Window.partitionBy("file").orderBy("page")
    transitions = _propagate_quote_state(
        transitions.filter("from_outside OR NOT from_inside"), page_window
    )

    pages = transitions.groupBy(page_keys).agg(
        *(max_by(name, "line").alias(name) for name in ("from_outside", "from_inside")),
        F.min(when(~col("from_inside"), col("line"))).alias("first_ending"),
    )
    following_pages = Window.partitionBy("file").orderBy(desc("page"))
    following_pages = following_pages.rowsBetween(Window.unboundedPreceding, -1)
    pages = _propagate_quote_state(pages, file_window).select(
        *page_keys,
        lag("from_outside", default=False).over(file_window).alias("begins_inside"),
        F.min("first_ending").over(following_pages).alias("later_ending"),
    )

    in_quotes = when(col("begins_inside"), col("from_inside")).otherwise(
        col("from_outside")
    )
    was_in_quotes = coalesce(lag(in_quotes).over(page_window), "begins_inside")
    following_lines = Window.partitionBy(page_keys).orderBy(desc("line"))
    closing_line = F.min(when(~in_quotes, col("line"))).over(following_lines)
    resolved = transitions.join(pages, page_keys).select(
        "file",
        col("line").alias("first"),
        coalesce(closing_line, "later_ending").alias("last"),
        (in_quotes & ~was_in_quotes).alias("opens"),
    )
    return resolved.filter("opens").drop("opens")


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Set ``from_outside`` and ``from_inside`` to the cumulative quote state over ``window``.

    Each transition preserves, toggles or sets the state. The result is the most recently set
    state (or the initial state if none was set), with all subsequent toggles applied.
    """
    outside = col("from_outside")
    inside = col("from_inside")
    toggled = col("swapped")
    with_parity = transitions.withColumn(
        "swapped", count_if(outside & ~inside).over(window) % 2 == 1
    )
    last_set = last(when(outside == inside, outside != toggled), ignorenulls=True).over(
        window
    )
    return with_parity.withColumns(
        {
            "from_outside": coalesce(last_set, lit(False)) != toggled,
            "from_inside": coalesce(last_set, lit(True)) != toggled,
        }
    )


def _concatenate(
    fragments: DataFrame, keys: list[str], order_by: str, separator: str
) -> DataFrame:
    sorted_texts = sort_array(collect_list(struct(order_by, "text")))["text"]
    return fragments.groupBy(keys).agg(
        array_join(sorted_texts, separator).alias("text")
    )
