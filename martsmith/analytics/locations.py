"""Shipping origins, destinations and distances for order items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct, try_divide, when

from martsmith.functions.geo import distance_km
from martsmith.functions.money import cents
from martsmith.operators.frames import filter_not_null
from martsmith.operators.joins import skew_join
from martsmith.operators.medians import exact_median
from martsmith.operators.skew import has_hot_key
from martsmith.sources.schemas import CUSTOMERS, GEOLOCATION, ITEMS, ORDERS, SELLERS
from martsmith.sources.tables import read_table, read_tables
from martsmith.workspace import materialize


def compute_zip_positions(geolocation: DataFrame) -> DataFrame:
    """Compute a ``position`` per ``zip`` using median coordinates, which are robust to outliers."""
    zip_col, *coordinate_cols = GEOLOCATION.columns[:3]
    points = GEOLOCATION.once(
        filter_not_null(geolocation, *coordinate_cols), zip_col, *coordinate_cols
    )
    axes = ["lat", "lng"]
    coordinates = points.toDF("zip", *axes).unpivot("zip", axes, "axis", "degrees")
    medians = (
        F.max(when(col("axis") == axis, col("median"))).alias(axis) for axis in axes
    )
    return materialize(
        exact_median(
            coordinates, ["zip", "axis"], "degrees", has_hot_key(geolocation, zip_col)
        )
        .groupBy("zip")
        .agg(struct(*medians).alias("position"))
    )


def with_origin(
    items: DataFrame, sellers: DataFrame, positions: DataFrame
) -> DataFrame:
    """Join on ``seller_id`` to add the seller's address and ``origin`` coordinates."""
    zip_col = "seller_zip_code_prefix"
    geocoded_sellers = skew_join(
        sellers, positions.toDF(zip_col, "origin"), zip_col, "left"
    )
    return skew_join(items, geocoded_sellers, "seller_id", "left")


def with_destination(
    orders: DataFrame, customers: DataFrame, positions: DataFrame
) -> DataFrame:
    """Join on ``customer_id`` to add the customer's state and ``destination`` coordinates."""
    zip_col = "customer_zip_code_prefix"
    accounts = CUSTOMERS.once(customers, zip_col, "customer_state")
    geocoded_accounts = skew_join(
        accounts, positions.toDF(zip_col, "destination"), zip_col, "left"
    )
    return skew_join(orders, geocoded_accounts, "customer_id", "left")


def route_km() -> Column:
    return distance_km(col("origin"), col("destination")).alias("distance_km")


def build_item_routes(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    *item_columns: str,
) -> DataFrame:
    """Return items that match an order, with the seller's address and distance to the customer."""
    positions = compute_zip_positions(geolocation)
    item_origins = with_origin(
        ITEMS.once(items, "seller_id", *item_columns), sellers, positions
    )
    order_destinations = with_destination(
        ORDERS.once(orders, "customer_id"), customers, positions
    )
    route_cols = [
        "seller_id",
        "seller_city",
        "seller_state",
        "customer_state",
        route_km(),
    ]
    return skew_join(item_origins, order_destinations, "order_id").select(
        *ITEMS.key, *route_cols, *item_columns
    )


def aggregate_freight_by_distance(routes: DataFrame, bucket_km: int = 250) -> DataFrame:
    """Aggregate items, price and freight by ``distance_km`` bucket, with one bucket for nulls."""
    total_price = F.sum(cents("price"))
    total_freight = F.sum(cents("freight_value"))
    distance_bucket = (floor(col("distance_km") / bucket_km) * bucket_km).cast("int")
    return routes.groupBy(distance_bucket.alias("from_km")).agg(
        count("*").alias("item_count"),
        total_price.alias("price_cents"),
        total_freight.alias("freight_cents"),
        try_divide(total_freight, total_price).alias("freight_per_price"),
    )


def find_geolocation_outliers(
    geolocation: DataFrame, radius_km: float = 100
) -> DataFrame:
    """Return distinct points more than ``radius_km`` from their zip prefix's median position."""
    points = geolocation.select(*GEOLOCATION.columns[:3]).toDF("zip", "lat", "lng")
    distance = distance_km(struct("lat", "lng"), col("position")).alias("distance_km")
    return (
        skew_join(points, compute_zip_positions(geolocation), "zip")
        .select(col("zip").alias("zip_code_prefix"), "lat", "lng", distance)
        .filter(col("distance_km") > radius_km)
        .distinct()
    )


def _read_routes(spark: SparkSession, data_dir: str, *item_columns: str) -> DataFrame:
    tables = read_tables(
        spark, data_dir, ORDERS, ITEMS, CUSTOMERS, SELLERS, GEOLOCATION
    )
    return build_item_routes(*tables, *item_columns)


def sales_with_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item sold with its seller's address and the seller-to-customer distance."""
    return _read_routes(spark, data_dir)


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freight-to-price ratio by shipping distance."""
    return aggregate_freight_by_distance(
        _read_routes(spark, data_dir, "price", "freight_value")
    )


def geolocation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier coordinates within each zip prefix, such as those with a flipped sign."""
    return find_geolocation_outliers(read_table(spark, data_dir, GEOLOCATION))
