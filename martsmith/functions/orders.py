"""Shared business definitions for orders, order change events and reviews."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, to_date, when

from martsmith.functions.dates import days_between, month_start

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
SHIPPED = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"

# Statuses of orders that will never be delivered.
ABANDONED_STATUSES = ("canceled", "unavailable")


def purchase_date() -> Column:
    return to_date(PURCHASED).alias("purchase_date")


def purchase_month() -> Column:
    return month_start(PURCHASED).alias("purchase_month")


def delivery_time_days() -> Column:
    return days_between(PURCHASED, DELIVERED).alias("delivery_time_days")


def delivery_delay_days() -> Column:
    """Return days from the date estimated at checkout to actual delivery; negative when early."""
    return days_between(ESTIMATED, DELIVERED).alias("delivery_delay_days")


def is_late() -> Column:
    """Return whether delivery was after the estimated date, or null if either date is null."""
    return (to_date(DELIVERED) > to_date(ESTIMATED)).alias("is_late")


def is_abandoned() -> Column:
    """Return whether the order is canceled or unavailable; false if the status is null."""
    return coalesce(col("order_status").isin(*ABANDONED_STATUSES), lit(False))


def is_delete() -> Column:
    return col("change_kind") == "delete"


def update_status() -> Column:
    """Return the order's status after applying a change feed record."""
    return when(is_delete(), "deleted").otherwise(col("order_status")).alias("status")


def has_valid_score() -> Column:
    return col("review_score").between(1, 5)


def has_low_score() -> Column:
    return col("review_score").between(1, 2)
