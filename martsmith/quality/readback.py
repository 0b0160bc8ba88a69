"""Validate a published table against the built mart using control totals and checksums."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    length,
    struct,
    unix_date,
    xxhash64,
    zeroifnull,
)

from martsmith.functions.money import cents
from martsmith.operators.frames import create_literal_df

_REPORT_COLUMNS = ("mart", "column_name", "row_count", "null_count", "control_total")
# Per-type conversion applied before summing a control total; integers are summed as is.
_CONTROL_VALUES = {"string": length, "date": unix_date, "double": cents}


class ReadbackMismatchError(RuntimeError):
    """Raised when the data read back from a target differs from the data written."""


def audit_readback(mart: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the row count, null count and control total of each column in ``actual``.

    A control total is the sum of a column's integers, cents, epoch days or string lengths.
    Raises ``ReadbackMismatchError`` if ``actual`` does not match ``expected``.

    Control totals miss values that move between rows or change without changing length, so summed
    row hashes are compared too. Each table is scanned once and neither is shuffled.
    """
    if list(map(str.lower, actual.columns)) != list(map(str.lower, expected.columns)):
        raise ReadbackMismatchError(
            f"{mart} came back with the columns {actual.columns}"
        )
    # A warehouse may return wider types than were written.
    cast_df = actual.select(
        *(col(name).cast(dtype).alias(name) for name, dtype in expected.dtypes)
    )
    expected_metrics = _compute_audit_metrics(expected)
    metrics = _compute_audit_metrics(cast_df)
    if mismatches := [
        name
        for name, value in expected_metrics.asDict().items()
        if value != metrics[name]
    ]:
        raise ReadbackMismatchError(
            f"{mart} came back changed in: {', '.join(mismatches)}"
        )

    rows = [
        (mart, name, metrics["row count"], *metrics[name]) for name in expected.columns
    ]
    report = create_literal_df(expected.sparkSession, _REPORT_COLUMNS, rows)
    return report.withColumns(
        {name: col(name).cast("long") for name in _REPORT_COLUMNS[2:]}
    )


def _compute_audit_metrics(df: DataFrame) -> Row:
    def build_column_metrics(name: str, dtype: str) -> Column:
        total = F.sum(_CONTROL_VALUES.get(dtype, col)(name))
        return struct(count_if(isnull(name)), zeroifnull(total)).alias(name)

    # xxhash64 ignores nulls, so hash a null indicator for each column as well.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(28,0)")
    return df.agg(
        count("*").alias("row count"),
        F.sum(row_hash).alias("row hashes"),
        *(build_column_metrics(name, dtype) for name, dtype in df.dtypes),
    ).first()
