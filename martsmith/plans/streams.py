"""Registry of streaming jobs by name, with the streaming and static sources of each."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from martsmith.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    LANDING_FILES,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    Source,
)
from martsmith.sources.tables import read_tables
from martsmith.streaming.business import follow_payments, follow_reviews
from martsmith.streaming.customers import follow_customer_files
from martsmith.streaming.delivery import follow_deliveries
from martsmith.streaming.feeds import read_inbox
from martsmith.streaming.order_changes import (
    follow_hourly_changes,
    follow_unshipped_orders,
)
from martsmith.streaming.sales import follow_sales
from martsmith.streaming.sessions import follow_sessions


@dataclass(frozen=True)
class StreamJob:
    follow: Callable[..., StreamingQuery]
    arriving: tuple[Source, ...]
    resting: tuple[Source, ...] = ()

    def start(
        self,
        spark: SparkSession,
        input_dir: str,
        out_dir: str,
        data_dir: str | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query on the Parquet files in ``<input_dir>/<table>``."""
        if self.resting and not data_dir:
            raise ValueError(
                f"this job also needs {[source.name for source in self.resting]}"
            )
        streams = [
            read_inbox(spark, f"{input_dir}/{source.name}", source)
            for source in self.arriving
        ]
        static_dfs = read_tables(spark, data_dir, *self.resting)
        return self.follow(*streams, *static_dfs, out_dir, interval)


STREAMS = {
    "customer_files": StreamJob(follow_customer_files, (LANDING_FILES,)),
    "sales_mart": StreamJob(
        follow_sales, (ORDERS,), (ITEMS, PRODUCTS, PAYMENTS, CUSTOMERS)
    ),
    "delivery_mart": StreamJob(follow_deliveries, (ORDER_UPDATES, ITEMS)),
    "statewise_payments": StreamJob(follow_payments, (PAYMENTS,), (ORDERS, CUSTOMERS)),
    "category_reviews": StreamJob(follow_reviews, (REVIEWS,), (ITEMS, PRODUCTS)),
    "hourly_order_changes": StreamJob(follow_hourly_changes, (ORDER_UPDATES,)),
    "unshipped_alerts": StreamJob(follow_unshipped_orders, (ORDER_UPDATES,)),
    "checkout_sessions": StreamJob(follow_sessions, (ORDERS,)),
}
