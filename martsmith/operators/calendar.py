"""Forward fill for daily time series, without a join to a calendar table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, date_sub, lead

from martsmith.functions.dates import explode_date_range


def forward_fill_daily(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    output_col: str,
    until: Column | None = None,
) -> DataFrame:
    """Repeat each row for every date from its ``date_col`` to the day before the key's next row.

    The generated dates go in ``output_col``. A key's last row is filled through ``until`` if
    given, and otherwise covers only its own date. ``df`` must have one row per key and date, so
    the date range bounds each window partition regardless of the source data volume.
    """
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    end_date = coalesce(
        date_sub(next_date, 1), col(date_col) if until is None else until
    )
    spans = df.withColumn("_last_day", end_date)
    return spans.withColumn(output_col, explode_date_range(date_col, "_last_day")).drop(
        "_last_day"
    )
