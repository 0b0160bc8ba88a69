"""Recommend products that each buyer has not yet purchased.

Buyers tend to repurchase within a category. A product's score is its share of category purchases
times the buyer's purchases in that category, plus a small prior for its global popularity.

The order within a category is the same for every buyer, so products are ranked once per group
(the ``shelf`` column): one per category and one global. A buyer's exact top N is found by scanning
each of their groups just deep enough to skip purchased products. Most buyers need only the top of
each ranking, so those entries are joined to them and their candidates are never shuffled.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from martsmith.analytics.buyers import BUYER_KEY
from martsmith.functions.dates import midnight
from martsmith.functions.orders import PURCHASED
from martsmith.marts.business import with_category
from martsmith.marts.orders import get_buyer_orders
from martsmith.models.evaluation import DEFAULT_CUTOFF, report
from martsmith.operators.frames import filter_not_null, union_by_name
from martsmith.operators.joins import skew_join
from martsmith.operators.packing import with_packed_ids
from martsmith.operators.ranking import get_top_n_per_key
from martsmith.operators.running import group_sum, sum_before, with_running_aggregates
from martsmith.operators.sieve import bloom_filter_join
from martsmith.sinks.folders import store
from martsmith.sources.schemas import CUSTOMERS, ITEMS, ORDERS, PRODUCTS
from martsmith.sources.tables import read_tables
from martsmith.workers import get_shuffle_partitions
from martsmith.workspace import materialize, resolve_output_dir

# Weight of the global popularity prior, in pseudo-purchases per buyer.
PRIOR_PURCHASES = 4
_GLOBAL_GROUP = "shop"
# Buyers with more products than this are high-volume and may need more than the truncated rankings.
_FEW_PRODUCTS = 100
# Chunk size, in ranks, for splitting a high-volume buyer's scan of a ranking.
_STRETCH = 1000


def recommend(history: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Rank the top ``count`` new products per buyer from distinct ``(buyer, product)`` pairs."""
    category_group = concat_ws(":", lit("category"), "product_category_name")
    group_purchases = with_packed_ids(with_category)(
        history, products, "left"
    ).withColumn("shelf", explode(array(lit(_GLOBAL_GROUP), category_group)))
    category_affinity = when(
        col("shelf") != _GLOBAL_GROUP, col("owned") / col("shelf_purchases")
    )
    prior_weight = PRIOR_PURCHASES / history.agg(F.count("*")).scalar()
    group_purchases = materialize(
        group_purchases.select(BUYER_KEY, "product_id", "shelf"), dense=True
    )
    return _select_top_candidates(
        group_purchases,
        col("buyers") * (zeroifnull(category_affinity) + prior_weight),
        count,
    )


def recommend_most_popular(history: DataFrame, count: int = 10) -> DataFrame:
    """Return each buyer's top ``count`` unpurchased products by buyer count, as a baseline."""
    return _select_top_candidates(
        history.withColumn("shelf", lit(_GLOBAL_GROUP)), col("buyers"), count
    )


def _select_top_candidates(
    group_purchases: DataFrame, score: Column, count: int
) -> DataFrame:
    """Return each buyer's top ``count`` unpurchased products by ``score`` across their groups."""
    rankings = with_running_aggregates(
        group_purchases.groupBy("shelf", "product_id").agg(
            F.count("*").alias("buyers")
        ),
        ["shelf"],
        [desc("buyers"), "product_id"],
        place=sum_before(lit(1)),
        shelf_purchases=group_sum(col("buyers")),
    )
    rankings = materialize(rankings, dense=True)
    high_volume_buyers = materialize(
        _find_high_volume_buyers(group_purchases.filter(col("shelf") == _GLOBAL_GROUP))
    )
    low_volume, high_volume = (
        skew_join(group_purchases, high_volume_buyers, BUYER_KEY, how)
        for how in ("left_anti", "left_semi")
    )

    def select_top_n(candidates: DataFrame) -> DataFrame:
        scores = candidates.groupBy(BUYER_KEY, "product_id").agg(
            F.max(score).alias("merit")
        )
        top_n = get_top_n_per_key(
            scores, [BUYER_KEY], [desc("merit"), "product_id"], count, "pick_rank"
        )
        return top_n.select(BUYER_KEY, "pick_rank", "product_id")

    return union_by_name(
        select_top_n(_get_low_volume_candidates(low_volume, rankings, count)),
        select_top_n(_get_top_unpurchased(high_volume, rankings, count)),
    )


@with_packed_ids
def _find_high_volume_buyers(history: DataFrame) -> DataFrame:
    return (
        history.groupBy(BUYER_KEY)
        .count()
        .filter(col("count") > _FEW_PRODUCTS)
        .select(BUYER_KEY)
    )


def _get_low_volume_candidates(
    group_purchases: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Low-volume variant of ``_get_top_unpurchased``; one task generates all of a buyer's rows."""
    entry = struct("place", "product_id", "buyers", "shelf_purchases")
    top_products = rankings.filter(col("place") < _FEW_PRODUCTS + count).groupBy(
        "shelf"
    )
    top_products = materialize(
        top_products.agg(sort_array(collect_list(entry)).alias("head"))
    )
    # Set the partition count explicitly to prevent coalescing, as these rows are exploded next.
    buyer_groups = (
        group_purchases.repartition(
            get_shuffle_partitions(group_purchases.sparkSession), BUYER_KEY
        )
        .groupBy(BUYER_KEY, "shelf")
        .agg(F.count("*").alias("owned"), collect_list("product_id").alias("own"))
    )
    candidate_entries = inline(F.slice("head", 1, (col("owned") + count).cast("int")))
    return (
        skew_join(buyer_groups, top_products, "shelf")
        .select(*buyer_groups.columns, candidate_entries)
        .filter(~array_contains("own", col("product_id")))
    )


def _get_top_unpurchased(
    group_purchases: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return at least the top ``count`` new products per buyer and group they purchased from."""
    chunk_start = col("start")
    max_rank = col("owned") + count - 1
    candidate_ranks = (
        group_purchases.groupBy(BUYER_KEY, "shelf")
        .agg(F.count("*").alias("owned"))
        .withColumn("start", explode(sequence(lit(0), max_rank, lit(_STRETCH))))
        .repartition(BUYER_KEY, "shelf", "start")
        .withColumn(
            "place",
            explode(sequence(chunk_start, least(max_rank, chunk_start + _STRETCH - 1))),
        )
    )
    candidates = skew_join(candidate_ranks, rankings, ["place", "shelf"])
    return candidates.join(group_purchases, [BUYER_KEY, "product_id"], "left_anti")


@with_packed_ids
def _get_distinct_purchases(
    orders: DataFrame, items: DataFrame, customers: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Return distinct buyer-product pairs; ``is_history`` flags those bought before ``cutoff``."""
    return (
        skew_join(
            filter_not_null(items, "product_id"),
            get_buyer_orders(orders, customers),
            "order_id",
        )
        .groupBy(BUYER_KEY, "product_id")
        .agg((F.min(PURCHASED) < midnight(cutoff)).alias("is_history"))
    )


def buyer_product_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime.date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Recommend ten products per buyer active before ``cutoff``; evaluate on later purchases."""
    out_dir = resolve_output_dir(spark, out_dir)
    orders, items, products, customers = read_tables(
        spark, data_dir, ORDERS, ITEMS, PRODUCTS, CUSTOMERS
    )
    purchases = materialize(
        _get_distinct_purchases(orders, items, customers, cutoff), dense=True
    )
    history = purchases.filter("is_history").drop("is_history")
    recommendations = store(recommend(history, products), f"{out_dir}/recommendations")

    recs_by_metric = {
        "model_hits": recommendations,
        "most_bought_hits": recommend_most_popular(history),
    }
    all_recs = union_by_name(
        *(df.withColumn(name, lit(True)) for name, df in recs_by_metric.items())
    )
    join_key = struct(BUYER_KEY, "product_id").alias("pair")
    holdout = purchases.filter("NOT is_history").select(join_key)
    hits = bloom_filter_join(
        all_recs.select(join_key, *recs_by_metric), holdout, "pair", "left_semi"
    )
    report(hits.agg(*(F.count(name).alias(name) for name in recs_by_metric)), out_dir)
    return recommendations
