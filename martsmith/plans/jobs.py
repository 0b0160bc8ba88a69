"""The three mart jobs: read CSV sources, build the marts, replace their tables in a target."""

import functools
import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martsmith import storage
from martsmith.functions.orders import DELIVERED, ESTIMATED, PURCHASED
from martsmith.marts.business import (
    customers_per_state,
    reviews_per_category,
    top_payment_types,
)
from martsmith.marts.delivery import delivery_mart
from martsmith.marts.sales import SALES_INPUTS, sales_mart
from martsmith.sinks.targets import Target
from martsmith.sources.csv_files import CsvFolder
from martsmith.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    MART_SOURCES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    Source,
)
from martsmith.workspace import materialize, scratch_scope, side_by_side

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """A published table, its build function, and that function's sources in argument order."""

    table: str
    build: Callable[..., DataFrame]
    sources: tuple[Source, ...]


_ORDER = ("order_id", "customer_id")
_MILESTONES = ORDERS.only(*_ORDER, PURCHASED, DELIVERED, ESTIMATED)
_CUSTOMER_STATES = CUSTOMERS.only("customer_id", "customer_state")
_PRODUCT_CATEGORIES = PRODUCTS.only("product_id", "product_category_name")
_LINES = ITEMS.only("order_id", "product_id", "seller_id")

JOBS = {
    "business": (
        Mart("statewisecustomer", customers_per_state, (_CUSTOMER_STATES,)),
        Mart(
            "statewisepayment",
            top_payment_types,
            (
                _CUSTOMER_STATES,
                ORDERS.only(*_ORDER),
                PAYMENTS.only("order_id", "payment_type"),
            ),
        ),
        Mart(
            "categorywisereviewscore",
            reviews_per_category,
            (
                ITEMS.only("order_id", "product_id"),
                _PRODUCT_CATEGORIES,
                REVIEWS.only("order_id", "review_score"),
            ),
        ),
    ),
    "delivery": (Mart("delivery", delivery_mart, (_MILESTONES, _LINES)),),
    "sales": (Mart("sales", sales_mart, SALES_INPUTS),),
}


def get_marts_for_jobs(jobs: Iterable[str]) -> list[Mart]:
    job_names = list(dict.fromkeys(jobs))
    if unknown := [name for name in job_names if name not in JOBS]:
        raise ValueError(f"unknown jobs {unknown}; choose from {list(JOBS)}")
    return [mart for name in job_names for mart in JOBS[name]]


def publish_marts(
    spark: SparkSession,
    sources: CsvFolder | str,
    target: Target,
    jobs: Iterable[str] = tuple(JOBS),
    journal: str | None = None,
) -> list[str]:
    """Run the selected jobs and return the names of the replaced tables.

    Each source is parsed once, on first use. A job's marts are built concurrently, and each is
    fully materialized before its table is replaced. A job starts only after the previous one is
    published, so a failure wastes no work on later jobs.

    The refresh is not atomic across tables: a failure is logged and re-raised, and can leave a
    mix of fresh and stale tables. A rerun always repairs this. With ``journal``, a directory of
    completion markers specific to this refresh, a rerun skips the tables already published.
    """
    folder = CsvFolder(sources) if isinstance(sources, str) else sources
    job_names = list(dict.fromkeys(jobs))
    marts = get_marts_for_jobs(job_names)
    if journal:
        marts = [
            mart
            for mart in marts
            if not storage.exists(spark, _get_marker_path(journal, mart))
        ]

    def read_source(source: Source) -> DataFrame:
        log.info("reading %s", source.name)
        return folder.read(spark, source)

    with scratch_scope(spark), side_by_side(spark) as submit:
        required_sources = {
            source.name: source for source in _get_required_sources(marts)
        }
        submit_read = functools.cache(
            lambda name: submit(read_source, required_sources[name])
        )
        for job in job_names:
            pending_marts = [mart for mart in JOBS[job] if mart in marts]
            inputs = [
                [submit_read(source.name) for source in mart.sources]
                for mart in pending_marts
            ]
            futures = [
                submit(_build, mart, tables)
                for mart, tables in zip(pending_marts, inputs)
            ]
            for mart, build_future in zip(pending_marts, futures):
                _publish(mart, build_future, target)
                if journal:
                    storage.touch(spark, _get_marker_path(journal, mart))
    return [mart.table for mart in marts]


def run_business_job(
    spark: SparkSession, sources: CsvFolder | str, target: Target
) -> None:
    """Replace customers per state, top payment type per state and reviews per category."""
    publish_marts(spark, sources, target, ["business"])


def run_delivery_job(
    spark: SparkSession, sources: CsvFolder | str, target: Target
) -> None:
    """Replace the delivery mart."""
    publish_marts(spark, sources, target, ["delivery"])


def run_sales_job(
    spark: SparkSession, sources: CsvFolder | str, target: Target
) -> None:
    """Replace the sales mart."""
    publish_marts(spark, sources, target, ["sales"])


def _get_marker_path(journal: str, mart: Mart) -> str:
    return f"{journal}/{mart.table}.done"


def _get_required_sources(marts: Iterable[Mart]) -> list[Source]:
    """Return each required source once, pruned to the columns that any of the ``marts`` reads."""
    columns: dict[str, dict] = {}
    for source in (source for mart in marts for source in mart.sources):
        columns.setdefault(source.name, {}).update(dict.fromkeys(source.columns))
    return [
        source.only(*columns[source.name])
        for source in MART_SOURCES
        if source.name in columns
    ]


def _build(mart: Mart, tables: Iterable[Future[DataFrame]]) -> DataFrame:
    input_dfs = [future.result() for future in tables]
    log.info("building %s", mart.table)
    return materialize(mart.build(*input_dfs), dense=True)


def _publish(mart: Mart, build_future: Future[DataFrame], target: Target) -> None:
    start_time = time.monotonic()
    try:
        mart_df = build_future.result()
        log.info("replacing %s in %s", mart.table, target)
        target.replace(mart.table, mart_df)
    except Exception:
        log.exception("could not publish %s", mart.table)
        raise
    log.info("replaced %s in %.1f s", mart.table, time.monotonic() - start_time)
