"""Strict type validation for string columns. Each check returns null for null input.

Spark's casts trim whitespace and accept formats such as ``1e3`` or ``2025-1-5``. These indicate
a malformed export, so a value must both match the exact format and cast successfully.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

from martsmith.functions.dates import DATE_PATTERN, TIME_PATTERN

_INTEGER_REGEX = "-?[0-9]+"
_DATE_REGEX = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_REGEX = " [0-9]{2}:[0-9]{2}:[0-9]{2}"

_REGEX_BY_TYPE = {
    "int": _INTEGER_REGEX,
    "bigint": _INTEGER_REGEX,
    "double": rf"{_INTEGER_REGEX}(?:\.[0-9]+)?",
    "date": _DATE_REGEX,
    "timestamp_ntz": f"{_DATE_REGEX}(?:{_TIME_REGEX})?",
}
_REGEX_BY_PATTERN = {DATE_PATTERN: _DATE_REGEX, TIME_PATTERN: _DATE_REGEX + _TIME_REGEX}


def matches_type(text: Column, type_name: str) -> Column:
    """Return whether ``text`` parses as the numeric or temporal Spark SQL type ``type_name``."""
    return _is_parseable(text, _REGEX_BY_TYPE[type_name], type_name)


def matches_datetime_pattern(text: Column, pattern: str) -> Column:
    """Return whether ``text`` is a valid date or timestamp that exactly matches ``pattern``."""
    return _is_parseable(text, _REGEX_BY_PATTERN[pattern], "timestamp_ntz")


def _is_parseable(text: Column, regex: str, type_name: str) -> Column:
    is_valid = text.rlike(rf"\A{regex}\z") & text.try_cast(type_name).isNotNull()
    return when(text.isNotNull(), is_valid)
