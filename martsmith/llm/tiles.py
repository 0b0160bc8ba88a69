"""Tiling that splits pairwise comparisons within a large group into tasks of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)


def block_for_id(row_id: str, num_blocks: Column) -> Column:
    """Hash-partition rows evenly into ``num_blocks`` blocks by ``row_id``."""
    return pmod(xxhash64(row_id), num_blocks)


def replicate_to_tiles(df: DataFrame, num_paired_blocks: Column) -> DataFrame:
    """Replicate each row to the ``(low, high)`` tiles that pair its ``block`` with each of the
    first ``num_paired_blocks`` blocks."""
    replicated = df.withColumn(
        "partner", explode(sequence(lit(0), num_paired_blocks - 1))
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return replicated.withColumns(tile_keys).drop("partner")
