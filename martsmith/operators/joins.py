"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from martsmith.operators.frames import filter_not_null, union_by_name
from martsmith.operators.skew import has_hot_key


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    null_matches: bool = False,
) -> DataFrame:
    """Run an inner or left-sided equi-join, planned so Spark can split a hot key across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly
    from the join's own shuffle and nothing downstream relies on its partitioning. An upstream
    or downstream aggregation or join on the same key silently disables this. Adding a temporary
    hash of the key to the join keys gives this join a partitioning that nothing else shares.
    The result equals a plain join, and a side that is small at runtime is still broadcast.

    If both sides have few rows per key, a plain join is cheaper because it reuses partitioning.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_cols = [cast_to_common_type(left, right, key) for key in keys]
    temp_cols = {"_join_hash": F.hash(key_cols[0])}
    if null_matches:
        temp_cols["_join_key"] = struct(*key_cols)
    left, right = left.withColumns(temp_cols), right.withColumns(temp_cols)
    if null_matches:
        right, keys = right.drop(*keys), []
    return left.join(right, [*keys, *temp_cols], how).drop(*temp_cols)


def cast_to_common_type(left: DataFrame, right: DataFrame, key: str) -> Column:
    """Cast ``key`` to the common type of both sides, so equal values have equal hashes."""
    left_keys = left.select(key)
    right_keys = right.select(key)
    if left_keys.dtypes[0][1] == right_keys.dtypes[0][1]:
        return col(key)
    return col(key).cast(left_keys.union(right_keys).schema[0].dataType).alias(key)


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the ``left`` rows whose ``key`` exists in ``right``; either side may be skewed."""
    return skew_join(left, right.select(key).distinct(), key, "left_semi")


def one_to_many_left_join(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    keys_from: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Left join ``parents`` to ``children``, handling skew on the child side.

    Spark never splits the right side of a left join, because each split would emit its own
    unmatched parents. If the children have a hot key, a null placeholder child is first added
    for each childless key. That allows an inner join, which Spark can split on both sides.
    ``keys_from`` gives two DataFrames with the same keys as the inputs that are cheaper to rescan.
    """
    parent_keys, child_keys = keys_from or (parents, children)
    if not has_hot_key(child_keys, key):
        return skew_join(parents, children, key, "left")

    unmatched_keys = (
        parent_keys.select(key, lit(False).alias("is_child"))
        .union(filter_not_null(child_keys, key).select(key, lit(True)))
        .groupBy(key)
        .agg(bool_or("is_child").alias("has_child"))
        .filter(~col("has_child"))
    )
    padded_children = union_by_name(
        filter_not_null(children, key), unmatched_keys.select(key)
    )
    joined_df = skew_join(parents, padded_children, key, null_matches=True)
    return joined_df.select(key, *joined_df.drop(key).columns)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 256
) -> DataFrame:
    """Run a salted inner join for keys with many distinct rows on both sides.

    Such a key can be below Spark's skew threshold and still produce too much output for one
    task. Its left rows are hashed into tiles (salt buckets) of about ``tile_rows``, and its right
    rows are replicated to every tile, so each task's output stays proportional to its input.
    """
    tile_counts = left.groupBy(key).agg(ceil(count("*") / tile_rows).alias("_tiles"))
    tile_counts = tile_counts.filter("_tiles > 1")
    num_tiles = coalesce("_tiles", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            skew_join(df, tile_counts, key, "left")
            .withColumn("_tile", salt)
            .drop("_tiles")
        )

    left = add_salt(left, pmod(xxhash64(*left.columns), num_tiles))
    right = add_salt(right, explode(sequence(lit(0), num_tiles - 1)))
    # Force a sort-merge join; a broadcast join would defeat the salting.
    return skew_join(left.hint("merge"), right, [key, "_tile"]).drop("_tile")
