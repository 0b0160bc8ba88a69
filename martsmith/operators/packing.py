"""Binary encoding that halves ID size, for transformations that mostly shuffle IDs.

Shuffle compression relies on repetition, which random 32-digit hex IDs lack, so they are packed
into 16 bytes. Other strings keep their bytes, plus a trailing null byte if they are 16 bytes or
longer. The encoding is lossless, and two packed IDs are equal only if the original strings are.
"""

import functools
from collections.abc import Callable
from typing import ParamSpec

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    octet_length,
    substring,
    unhex,
    when,
)

ID_COLUMNS = frozenset(
    {"order_id", "customer_id", "customer_unique_id", "product_id", "seller_id"}
)

_Arguments = ParamSpec("_Arguments")
_PACKED_BYTES = 16


def with_packed_ids(
    step: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate ``step`` to pack ``ID_COLUMNS`` in its inputs and unpack them in its result.

    ``step`` may join on, group by, count and rename these IDs. It must not sort by them, treat
    them as strings, return them in nested columns, or create binary columns of its own.
    """

    @functools.wraps(step)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        input_dfs = [
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        ]
        dtypes = [
            (name.lower(), dtype) for df in input_dfs for name, dtype in df.dtypes
        ]
        # Existing binary columns would be indistinguishable from packed IDs when unpacking.
        if any(dtype == "binary" for _, dtype in dtypes):
            return step(*args, **kwargs)
        id_cols = ID_COLUMNS - {name for name, dtype in dtypes if dtype != "string"}

        def pack_ids(arg):
            if not isinstance(arg, DataFrame):
                return arg
            return _convert_columns(
                arg, [name for name in arg.columns if name.lower() in id_cols], _pack
            )

        result = step(
            *map(pack_ids, args),
            **{name: pack_ids(arg) for name, arg in kwargs.items()},
        )
        return _convert_columns(
            result,
            [name for name, dtype in result.dtypes if dtype == "binary"],
            _unpack,
        )

    return wrapper


def _convert_columns(
    df: DataFrame, columns: list[str], convert: Callable[[Column], Column]
) -> DataFrame:
    return (
        df.withColumns({name: convert(col(name)) for name in columns})
        if columns
        else df
    )


def _pack(text: Column) -> Column:
    raw_bytes = text.cast("binary")
    return (
        when(octet_length(text) < _PACKED_BYTES, raw_bytes)
        .when(text.rlike(rf"\A[0-9a-f]{{{2 * _PACKED_BYTES}}}\z"), unhex(text))
        .otherwise(concat(raw_bytes, lit(b"\0")))
    )


def _unpack(packed: Column) -> Column:
    size = octet_length(packed)
    return (
        when(size < _PACKED_BYTES, packed.cast("string"))
        .when(size == _PACKED_BYTES, lower(F.hex(packed)))
        .otherwise(substring(packed, 1, size - 1).cast("string"))
    )
