"""Text normalisation and tokenisation functions."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    trim,
)


def normalize_text(text: Column | str) -> Column:
    """Lowercase ``text``, strip accents, and collapse and trim whitespace. Return null if empty.

    Spark has no Unicode normalisation, so that step runs in a pandas UDF on Arrow batches.
    Apply this to a column's distinct values rather than to every row.
    """

    @pandas_udf("string")
    def normalize_nfd(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFD")

    unaccented = lower(regexp_replace(normalize_nfd(text), r"\p{Mn}", ""))
    return nullif(trim(regexp_replace(unaccented, r"[ \t\r\n]+", " ")), lit(""))


def tokenize_words(text: Column | str, min_length: int = 1) -> Column:
    """Split ``text`` into lowercase words of at least ``min_length`` letters, preserving order."""
    return regexp_extract_all(lower(text), lit(rf"\p{{L}}{{{min_length},}}+"), 0)
