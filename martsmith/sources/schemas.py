"""Declared schemas of the marketplace's raw tables. All timestamps are timezone-naive."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sha2, struct
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


@dataclass(frozen=True, eq=False)
class Source:
    """Definition of a raw source table.

    ``key`` is the intended primary key, although exports may contain duplicates.
    ``key_is_reliable`` means that rows sharing a key are exact duplicates. ``free_text`` lists
    columns of unbounded length that may contain line breaks.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    key_is_reliable: bool = True
    free_text: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def part(self, *columns: str) -> StructType:
        """Return a schema containing only ``columns``."""
        return StructType([self.schema[name] for name in columns])

    def only(self, *columns: str) -> "Source":
        """Return a copy of this source with its schema pruned to ``columns``."""
        return replace(self, schema=self.part(*columns))

    def once(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Deduplicate this table's rows and select the key and ``columns``."""
        projection = [*self.key, *columns]
        if self.key_is_reliable:
            return df.select(projection).distinct()
        # Hashing free text distinguishes rows just as well and makes the shuffle far cheaper.
        selected_names = df.select(projection).columns
        other_names = (name for name in df.columns if name not in selected_names)
        other_values = struct(
            *(
                sha2(name, 256) if name in self.free_text else name
                for name in other_names
            )
        )
        return (
            df.select(*projection, other_values.alias("_rest")).distinct().drop("_rest")
        )


def build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


ORDERS = Source(
    "shop_orders",
    build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIMESTAMP_NTZ,
        order_approved_at=TIMESTAMP_NTZ,
        order_delivered_carrier_date=TIMESTAMP_NTZ,
        order_delivered_customer_date=TIMESTAMP_NTZ,
        order_estimated_delivery_date=TIMESTAMP_NTZ,
    ),
    key=("order_id",),
)

ITEMS = Source(
    "order_items",
    build_schema(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIMESTAMP_NTZ,
        price=DOUBLE,
        freight_value=DOUBLE,
    ),
    key=("order_id", "order_item_id"),
)

PAYMENTS = Source(
    "order_payments",
    build_schema(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=DOUBLE,
    ),
    key=("order_id", "payment_sequential"),
)

REVIEWS = Source(
    "order_reviews",
    build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIMESTAMP_NTZ,
        review_answer_timestamp=TIMESTAMP_NTZ,
    ),
    key=("review_id",),
    key_is_reliable=False,
    free_text=("review_comment_title", "review_comment_message"),
)

# The "lenght" misspelling in two column names comes from the catalogue export.
PRODUCTS = Source(
    "products",
    build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INT,
        product_description_lenght=INT,
        product_photos_qty=INT,
        product_weight_g=INT,
        product_length_cm=INT,
        product_height_cm=INT,
        product_width_cm=INT,
    ),
    key=("product_id",),
)

CUSTOMERS = Source(
    "shop_customers",
    build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    key=("customer_id",),
)

SELLERS = Source(
    "sellers",
    build_schema(
        seller_id=TEXT, seller_zip_code_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
    ),
    key=("seller_id",),
)

GEOLOCATION = Source(
    "geolocation",
    build_schema(
        geolocation_zip_code_prefix=TEXT,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    key=(),
    key_is_reliable=False,
)

ORDER_UPDATES = Source(
    "order_updates",
    StructType(
        build_schema(
            update_id=LONG,
            change_kind=TEXT,
            changed_at=TIMESTAMP_NTZ,
            received_at=TIMESTAMP_NTZ,
        ).fields
        + ORDERS.schema.fields
    ),
    key=("update_id",),
)

LANDING_FILES = Source(
    "landing_files",
    build_schema(
        file_id=LONG,
        source_name=TEXT,
        file_name=TEXT,
        arrived_at=TIMESTAMP_NTZ,
        content=TEXT,
    ),
    key=("file_id",),
)

# A single large CSV file of reviews, stored as one block of text per row.
REVIEW_EXPORT = Source(
    "review_export", build_schema(block_id=LONG, content=TEXT), key=("block_id",)
)

MART_SOURCES = (ORDERS, ITEMS, PAYMENTS, REVIEWS, PRODUCTS, CUSTOMERS)
ALL_SOURCES = (
    *MART_SOURCES,
    SELLERS,
    GEOLOCATION,
    ORDER_UPDATES,
    LANDING_FILES,
    REVIEW_EXPORT,
)
