"""Helpers for the order change feed, whose events can be late, duplicated or out of order.

Conflicts are resolved by last-write-wins on event time, not arrival time. Stored tables track the
latest change version for each order, including deleted orders, so a stale change can never
overwrite a newer one. This makes merges idempotent and independent of batch boundaries.
"""

import datetime
import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from martsmith.functions.dates import midnight, month_start
from martsmith.functions.orders import is_delete
from martsmith.operators.frames import filter_not_null, union_by_name
from martsmith.operators.ranking import get_latest_per_key
from martsmith.sources.schemas import ORDER_UPDATES, ORDERS

log = logging.getLogger(__name__)

CHANGE_ORDER = ("changed_at", "update_id")
# Version columns identifying the change that produced a stored row. Null for the initial load.
CHANGE_VERSION = ORDER_UPDATES.part(*CHANGE_ORDER, "received_at")


def with_null_version(df: DataFrame) -> DataFrame:
    """Add null version columns to initial-load rows so that any change supersedes them."""
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in CHANGE_VERSION}
    )


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change for each order."""
    return get_latest_per_key(updates, ORDERS.key, CHANGE_ORDER)


def get_upserted_orders(updates: DataFrame) -> DataFrame:
    """Return the final state of each changed order, unless its latest change is a delete."""
    return get_latest_changes(updates).filter(~is_delete()).select(*ORDERS.columns)


def get_unapplied_changes(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each order's latest change if it is newer than all its versions in ``stored``."""
    applied = filter_not_null(stored, "update_id").select(
        *ORDERS.key, *CHANGE_ORDER, lit(True).alias("is_applied")
    )
    latest_changes = get_latest_per_key(
        union_by_name(updates, applied), ORDERS.key, [*CHANGE_ORDER, "is_applied"]
    )
    return latest_changes.filter(isnull("is_applied")).drop("is_applied")


def monthly_batches(updates: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch of ``updates`` per arrival month, oldest first."""
    received_at = col("received_at")
    for (month,) in sorted(
        updates.select(month_start(received_at)).distinct().collect()
    ):
        log.info("merging the changes received in %s", f"{month:%Y-%m}")
        next_month = (month + datetime.timedelta(days=31)).replace(day=1)
        yield updates.filter(
            (received_at >= midnight(month)) & (received_at < midnight(next_month))
        )
