"""Sharding by hierarchical weighted rendezvous hashing, using native DataFrame operations.

Each row is routed from region to rack to shard. At each level, every child gets an exponential
variate from a hash of the row's key and the child's name, scaled by its weight, and the child with
the lowest value is selected (the straw buckets of Weil et al., "CRUSH", 2006). Children therefore
receive rows in proportion to their weights, and changing a weight only moves rows into or out of
the subtrees that contain it.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    ln,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from martsmith.workers import get_shuffle_partitions

# Approximate number of hash buckets per shuffle partition, to balance tasks when assigning slots.
_PIECES_PER_PARTITION = 8


class Shard(NamedTuple):
    """A leaf of the hierarchy. Rack and region weights are the sums of their shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    raises the region's weight, so its other shards also receive some rows from other regions.
    """
    racks = (number // shards_per_rack for number in range(num_shards))
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column | str, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for ``key``. Null is treated like any other key."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must differ")
    if not (active_shards := [shard for shard in layout if shard.weight > 0]):
        raise ValueError("at least one shard must have a weight above 0")

    def score_child(child: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(lit(seed), child["name"], key), 11)
        return struct(
            -ln((bits + 1) / 2.0**53) / child["weight"], child["next"].alias("next")
        )

    node = lit(0)
    for level in _levels(active_shards):
        children = from_json(
            lit(json.dumps(level)),
            "array<array<struct<name:string,weight:double,next:int>>>",
        )
        node = array_min(transform(get(children, node), score_child))["next"]
    # The result is never null. Marking it non-nullable stops Spark from traversing the tree again
    # just to filter out nulls.
    return coalesce(node, lit(-1))


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    row_id: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``shard``, derived from ``key``, and ``slot``, the row's 0-based position in its shard.

    Slots are ordered by a hash of ``row_id``, giving a deterministic pseudorandom order; rows with
    duplicate or null ids get adjacent slots. To avoid sorting a shard in a single task, even with
    a hot ``key``, the hash range is split into buckets that are numbered separately and offset by
    the row count of the preceding buckets.
    """
    target_buckets = _PIECES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucket_bits = max(1, (target_buckets // len(layout)).bit_length())
    sort_key = xxhash64(row_id, lit(seed))
    bucketed = df.select(
        struct("*").alias("row"),
        shard_for_key(key, layout, seed).alias("shard"),
        sort_key.alias("order"),
        shiftright(sort_key, 64 - bucket_bits).alias("piece"),
    )
    counts = bucketed.groupBy("shard", "piece").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("piece")
    ) - col("count")
    # Safe to broadcast for any input: at most two rows per shard and sixteen per shuffle partition.
    bucket_offsets = broadcast(
        counts.select("shard", "piece", preceding_count.alias("first"))
    )
    bucket_window = Window.partitionBy("shard", "piece").orderBy(
        "order", col("row")[row_id]
    )
    slot = col("first") + row_number().over(bucket_window) - 1
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    with_slots = bucketed.join(bucket_offsets, ["shard", "piece"]).withColumn(
        "slot", slot
    )
    return with_slots.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``, with a contiguous range of slots in each file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _levels(layout: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return the child nodes, indexed by level and parent. ``next`` is the child's index among
    the parents of the next level, or the shard number at the leaf level."""
    levels, parents = [], [layout]
    for field in ("region", "rack", "number"):
        level, subtrees = [], []
        for shards in parents:
            groups: dict[str | int, list[Shard]] = {}
            for shard in shards:
                groups.setdefault(getattr(shard, field), []).append(shard)
            level.append([])
            for name, members in groups.items():
                weight = float(sum(shard.weight for shard in members))
                next_index = name if field == "number" else len(subtrees)
                level[-1].append(
                    {"name": f"{field} {name}", "weight": weight, "next": next_index}
                )
                subtrees.append(members)
        levels.append(level)
        parents = subtrees
    return levels
