"""Column expressions for parsing CSV (RFC 4180), shared by all readers in this package.

A field is quoted only if its first character is a quote, and quotes are escaped only by doubling.
All regex repetitions are possessive, so fields of any length are matched without recursion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
# Quotes that do not enclose an entire field are literals, so they cannot consume later records.
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PREFIX}"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def ends_in_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(
        rf'\A(?:(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PREFIX}\z'
    )


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), raw_fields).otherwise(split(record, ","))


def unquoted(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    unquoted_fields = transform(split_raw_fields(record), unquoted)
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))
