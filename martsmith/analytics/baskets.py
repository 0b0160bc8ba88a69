"""Market basket analysis: frequent pairs, connected components and product centrality.

A basket is the set of distinct products in an order. The number of pairs is quadratic in basket
size, so a single bulk order would dominate any job that enumerates them. All three results are
exact over all baskets without enumerating the pairs in the largest ones:

* Each product has an *anchor*, the largest basket containing it. Anchors are handled with a count
  or a lookup; only the product's smaller baskets are searched for co-purchased products.
* Components are computed from the cheaper side of the bipartite order-product graph.
* PageRank propagates weight from products to baskets and back.
* Neighbours in bulk orders are aggregated per set of bulk orders without being materialized.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from martsmith.operators.components import find_component_roots
from martsmith.operators.frames import filter_not_null, union_by_name
from martsmith.operators.joins import skew_join, tiled_join
from martsmith.operators.linear import solve
from martsmith.operators.packing import with_packed_ids
from martsmith.sources.schemas import ITEMS
from martsmith.sources.tables import read_table
from martsmith.workers import get_shuffle_partitions
from martsmith.workspace import cached, materialize

# Target number of edges per salt bucket for high-degree products and large baskets.
_PART_EDGES = 4096


def build_basket_items(items: DataFrame) -> DataFrame:
    """Return distinct order-product rows with ``basket_size``, ``product_orders`` and ``anchor``."""
    basket_items = (
        filter_not_null(items, "product_id").select("order_id", "product_id").distinct()
    )
    basket_sizes = basket_items.groupBy("order_id").agg(count("*").alias("basket_size"))
    items_with_size = materialize(skew_join(basket_items, basket_sizes, "order_id"))
    product_stats = items_with_size.groupBy("product_id").agg(
        count("*").alias("product_orders"),
        F.max(struct("basket_size", "order_id")).alias("anchor"),
    )
    return materialize(skew_join(items_with_size, product_stats, "product_id"))


def _is_anchor_order() -> Column:
    return col("order_id") == col("anchor.order_id")


def find_frequent_pairs(items: DataFrame) -> DataFrame:
    """Return product pairs that share at least two baskets, with confidence and lift.

    Of the baskets two products share, only the largest can be the anchor of either. A frequent
    pair therefore always co-occurs outside both anchors (prefix filtering, Chaudhuri et al.,
    2006), and one lookup in the smaller anchor completes its count.
    """
    basket_items = build_basket_items(items)
    non_anchor_items = basket_items.filter(~_is_anchor_order())
    candidate_pairs = (
        tiled_join(
            non_anchor_items.select("order_id", col("product_id").alias("product_a")),
            non_anchor_items.select("order_id", col("product_id").alias("product_b")),
            "order_id",
        )
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .count()
    )
    stats = struct("product_orders", "anchor")
    products = basket_items.filter(_is_anchor_order()).select("product_id", stats)
    for side in "ab":
        candidate_pairs = skew_join(
            candidate_pairs, products.toDF(f"product_{side}", side), f"product_{side}"
        )
    a_has_smaller_anchor = col("a.anchor") < col("b.anchor")
    keyed_pairs = candidate_pairs.withColumns(
        {
            "order_id": least("a.anchor", "b.anchor")["order_id"],
            "product_id": when(a_has_smaller_anchor, col("product_b")).otherwise(
                col("product_a")
            ),
        }
    )
    basket_lookup = basket_items.select("order_id", "product_id", lit(1).alias("found"))

    support_count = col("count") + zeroifnull("found")
    confidence_a, confidence_b = (
        support_count / col(f"{side}.product_orders") for side in "ab"
    )
    basket_count = basket_items.agg(count_distinct("order_id")).scalar()
    return (
        skew_join(keyed_pairs, basket_lookup, ["order_id", "product_id"], "left")
        .filter(support_count >= 2)
        .select(
            "product_a",
            "product_b",
            support_count.alias("together"),
            confidence_a.alias("confidence_a"),
            confidence_b.alias("confidence_b"),
            (confidence_a * basket_count / col("b.product_orders")).alias("lift"),
        )
    )


def find_product_components(items: DataFrame) -> DataFrame:
    """Find connected components of products, linking those that share at least two baskets.

    Two products in two baskets form a 4-cycle, which is detected from its highest-degree vertex
    (Chiba and Nishizeki, 1985). If that vertex is a product, the cycle yields the edge directly.
    If it is a basket, all products common to both baskets are in one component, so linking each
    to the lowest product ID gives the same connectivity as enumerating every pair.
    """
    basket_items = build_basket_items(items)
    candidate_edges = basket_items.filter(
        "basket_size > 1 AND product_orders > 1"
    ).select(
        struct("product_orders", "product_id").alias("product"),
        struct("basket_size", "order_id").alias("basket"),
        "product_id",
        "order_id",
    )
    product_has_max_degree = col("product.product_orders") >= col("basket.basket_size")

    direct_edges = (
        _find_degree_ordered_wedges(
            candidate_edges, "product", "order_id", product_has_max_degree
        )
        .groupBy(col("start.product_id").alias("a"), col("end.product_id").alias("b"))
        .count()
        .filter("count >= 2")
    )
    shared_products = _find_degree_ordered_wedges(
        candidate_edges, "basket", "product_id", ~product_has_max_degree
    ).select(
        col("start.order_id").alias("one"),
        col("end.order_id").alias("other"),
        "product_id",
    )
    overlap_stats = shared_products.groupBy("one", "other").agg(
        F.min("product_id").alias("least"), count("*").alias("count")
    )
    star_edges = skew_join(
        shared_products, overlap_stats.filter("count >= 2"), ["one", "other"]
    )
    roots = find_component_roots(
        direct_edges.select("a", "b").union(star_edges.select("product_id", "least"))
    )

    components = (
        basket_items.filter(_is_anchor_order())
        .join(roots.toDF("product_id", "root"), "product_id", "left")
        .select("product_id", coalesce("root", "product_id").alias("group_id"))
    )
    non_root_counts = roots.groupBy(col("root").alias("group_id")).count()
    return skew_join(components, non_root_counts, "group_id", "left").select(
        "product_id", "group_id", (zeroifnull("count") + 1).alias("group_size")
    )


def _find_degree_ordered_wedges(
    edges: DataFrame, vertex_col: str, join_key: str, outranks_middle: Column
) -> DataFrame:
    """Return two-hop paths ``start`` - ``join_key`` - ``end`` whose start has the highest degree."""
    start_edges = edges.filter(outranks_middle).select(
        join_key, col(vertex_col).alias("start")
    )
    end_edges = edges.select(join_key, col(vertex_col).alias("end"))
    return tiled_join(start_edges, end_edges, join_key).filter(
        col("end") < col("start")
    )


@with_packed_ids
def rank_products(
    items: DataFrame, damping: float = 0.85, accuracy: float = 1e-3
) -> DataFrame:
    """Compute product PageRank, weighting each edge by the number of shared baskets.

    Ranks are proportional to the solution of ``x = 1 + damping * P @ x``, where ``P`` is the
    random-walk transition matrix. The system is symmetric in ``x / strength``, where a product's
    strength is the sum of its edge weights. The relative error of each ``x`` is bounded by the
    largest residual, and normalizing the ranks to sum to 1 at most doubles it, so each rank is
    within ``accuracy`` of its converged value.
    """
    basket_items = build_basket_items(items)
    copurchased_items = basket_items.filter("basket_size > 1")
    # Use numeric surrogate keys from here on; they are much smaller than the original IDs.
    products = _with_surrogate_id(
        basket_items.filter(_is_anchor_order()).select("product_id"), "id"
    )
    baskets = _with_surrogate_id(
        copurchased_items.select("order_id").distinct(), "basket"
    )
    edges = skew_join(
        skew_join(copurchased_items, baskets, "order_id"), products, "product_id"
    )
    edges = materialize(edges.select("basket", "id", "basket_size", "product_orders"))
    equations = edges.groupBy("id").agg(
        F.sum(col("basket_size") - 1).cast("double").alias("diagonal"),
        count("*").alias("baskets"),
        F.max("product_orders").alias("product_orders"),
        lit(1.0).alias("target"),
    )

    with (
        cached(_partition_edges(edges, "id", "product_orders")) as edges_by_product,
        cached(_partition_edges(edges, "basket", "basket_size")) as edges_by_basket,
    ):

        def propagate_weights(weights: DataFrame) -> DataFrame:
            grouped_weights = _join_vertex_values(
                edges_by_product, weights, "id", "product_orders"
            ).groupBy("basket")
            basket_totals = grouped_weights.agg(
                F.sum("value").alias("pool"), count("*").alias("basket_size")
            )
            self_loop_correction = weights.select(
                "id", (-col("baskets") * col("value")).alias("pool")
            )
            contributions = union_by_name(
                _join_vertex_values(
                    edges_by_basket, basket_totals, "basket", "basket_size"
                ),
                self_loop_correction,
            )
            return contributions.groupBy("id").agg(
                (-damping * F.sum("pool")).alias("value")
            )

        solution = solve(
            materialize(equations), propagate_weights, tolerance=0.45 * accuracy
        )

    raw_rank = coalesce(col("solution") * col("diagonal"), lit(1.0))
    total_rank = solution.agg(zeroifnull(F.sum(raw_rank - 1))).scalar() + (
        products.agg(count("*")).scalar()
    )
    neighbour_counts = count_neighbours(
        edges.withColumnsRenamed({"basket": "order_id", "id": "product_id"})
    )
    neighbours = zeroifnull("neighbours").alias("neighbours")
    return (
        products.join(
            neighbour_counts.withColumnRenamed("product_id", "id"), "id", "left"
        )
        .join(solution, "id", "left")
        .select("product_id", neighbours, (raw_rank / total_rank).alias("centrality"))
    )


def _salt_bucket_count(degree_col: str) -> Column:
    return ceil(col(degree_col) / _PART_EDGES)


def _partition_edges(edges: DataFrame, vertex_col: str, degree_col: str) -> DataFrame:
    """Salt, repartition and sort edges for ``_join_vertex_values``.

    Once cached, the edges need no further shuffle or sort in any iteration.
    """
    salt = pmod(xxhash64("basket", "id"), _salt_bucket_count(degree_col)).alias("part")
    salted_edges = edges.select("basket", "id", salt)
    salted_edges = salted_edges.repartition(
        get_shuffle_partitions(edges.sparkSession), vertex_col, "part"
    )
    return salted_edges.sortWithinPartitions(vertex_col, "part")


def _join_vertex_values(
    edges: DataFrame, vertex_values: DataFrame, vertex_col: str, degree_col: str
) -> DataFrame:
    """Replicate ``vertex_values`` across salt buckets and join to ``edges`` on ``vertex_col``."""
    replicated_values = vertex_values.withColumn(
        "part", explode(sequence(lit(0), _salt_bucket_count(degree_col) - 1))
    )
    return edges.hint("merge").join(replicated_values, [vertex_col, "part"])


def _with_surrogate_id(rows: DataFrame, column: str) -> DataFrame:
    return materialize(rows.withColumn(column, monotonically_increasing_id()))


def count_neighbours(
    basket_items: DataFrame, bulk_threshold: int = 64, max_tracked_baskets: int = 256
) -> DataFrame:
    """Count the distinct other products that each product shares a basket with.

    Expects rows as produced by ``build_basket_items``. Baskets with more than ``bulk_threshold``
    products are bulk baskets. Products in the same set of bulk baskets share a *profile*, and
    bulk baskets are processed per profile. Product pairs are enumerated only for smaller baskets.
    Neither ``bulk_threshold`` nor ``max_tracked_baskets`` affects the result.
    """
    is_bulk = col("basket_size") > bulk_threshold
    bulk_items = basket_items.filter(is_bulk).select(
        "product_id", xxhash64("order_id").alias("basket")
    )
    profile = struct(count("*").alias("baskets"), bit_xor("basket").alias("digest"))
    profiles = materialize(
        bulk_items.groupBy("product_id").agg(profile.alias("profile"))
    )
    profile_baskets = skew_join(bulk_items, profiles, "product_id").groupBy(
        "profile", "basket"
    )
    profile_baskets = materialize(profile_baskets.agg(count("*").alias("products")))
    bulk_neighbours = skew_join(
        profiles,
        _count_profile_neighbours(profile_baskets, max_tracked_baskets),
        "profile",
    )

    non_bulk_items = basket_items.filter(~is_bulk).select("order_id", "product_id")
    non_bulk_items = materialize(
        skew_join(non_bulk_items, profiles, "product_id", "left")
    )
    partners = non_bulk_items.withColumnsRenamed(
        {"product_id": "partner", "profile": "other"}
    )
    pairs = non_bulk_items.join(partners, "order_id").drop("order_id").distinct()
    pairs = pairs.withColumn("ends", sort_array(array("profile", "other")))
    # Two profiles overlap if any basket of the first (in sort order) also belongs to the second.
    profile_pairs = filter_not_null(pairs, "profile", "other").select("ends").distinct()
    candidates = skew_join(
        profile_pairs.withColumn("profile", col("ends")[0]), profile_baskets, "profile"
    )
    candidates = candidates.select("ends", "basket", col("ends")[1].alias("profile"))
    overlapping_profiles = (
        skew_join(candidates, profile_baskets, ["basket", "profile"], "left_semi")
        .select("ends")
        .distinct()
    )
    non_bulk_neighbours = skew_join(
        pairs, overlapping_profiles, "ends", "left_anti"
    ).withColumn("reach", lit(1))

    # Subtract 1 because each product is counted once as its own neighbour.
    neighbours_by_product = union_by_name(bulk_neighbours, non_bulk_neighbours).groupBy(
        "product_id"
    )
    return neighbours_by_product.agg((F.sum("reach") - 1).alias("neighbours"))


def _count_profile_neighbours(
    profile_baskets: DataFrame, max_tracked_baskets: int
) -> DataFrame:
    """Count the distinct products across all baskets of each profile.

    Two profiles match in every basket they share but are counted only in the first. Each row
    tracks its profile's preceding baskets to identify that basket, so pairs can be aggregated
    map-side. Profiles with more than ``max_tracked_baskets`` baskets skip this tracking; their
    pairs are enumerated and deduplicated instead.
    """
    is_tracked = col("profile.baskets") <= max_tracked_baskets
    profile_window = Window.partitionBy("profile").orderBy("basket")
    preceding_baskets = collect_list("basket").over(
        profile_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    tracked = materialize(
        profile_baskets.filter(is_tracked).withColumn("earlier", preceding_baskets)
    )
    untracked = profile_baskets.filter(~is_tracked)

    def join_on_basket(left: DataFrame, right: DataFrame) -> DataFrame:
        return tiled_join(
            left, right.select("basket", struct("*").alias("other")), "basket"
        )

    columns = ["profile", col("other.profile").alias("other_profile"), "other.products"]
    profile_pairs = join_on_basket(tracked, tracked).filter(
        ~arrays_overlap("earlier", "other.earlier")
    )
    profile_pairs = profile_pairs.select(columns)
    if not untracked.isEmpty():
        for left, right in ((untracked, profile_baskets), (tracked, untracked)):
            profile_pairs = profile_pairs.union(
                join_on_basket(left, right).select(columns).distinct()
            )
    return profile_pairs.groupBy("profile").agg(F.sum("products").alias("reach"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that are ordered together, with confidence and lift."""
    return find_frequent_pairs(read_table(spark, data_dir, ITEMS))


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return find_product_components(read_table(spark, data_dir, ITEMS))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return rank_products(read_table(spark, data_dir, ITEMS))
