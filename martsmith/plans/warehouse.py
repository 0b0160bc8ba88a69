"""Scheduled warehouse refresh and readback audit, configured only by environment variables."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from martsmith.operators.frames import union_by_name
from martsmith.plans.jobs import JOBS, get_marts_for_jobs, publish_marts
from martsmith.quality.readback import audit_readback
from martsmith.sinks.rehearsal import register_mock_warehouse
from martsmith.sinks.targets import Target, target_from_environment
from martsmith.sources.tables import read_tables
from martsmith.workspace import materialize, resolve_output_dir, scratch_scope

SOURCE_PATH_ENV_VAR = "MARTSMITH_SOURCE_PATH"


def refresh_warehouse(
    spark: SparkSession, environ: Mapping[str, str] = os.environ
) -> DataFrame:
    """Replace all five marts in the configured target and return the published row counts."""
    if not environ.get(SOURCE_PATH_ENV_VAR):
        raise ValueError(f"no sources are configured: set {SOURCE_PATH_ENV_VAR}")
    target = target_from_environment(environ)
    publish_marts(spark, environ[SOURCE_PATH_ENV_VAR], target)
    return count_published_rows(spark, target)


def count_published_rows(spark: SparkSession, target: Target) -> DataFrame:
    """Return the ``row_count`` of each ``mart``, read back from the target."""

    def count_rows(table: str) -> DataFrame:
        return target.read(spark, table).agg(
            lit(table).alias("mart"), count("*").alias("row_count")
        )

    return union_by_name(*(count_rows(mart.table) for mart in get_marts_for_jobs(JOBS)))


def publish_and_audit(
    spark: SparkSession, data_dir: str, environ: Mapping[str, str] = os.environ
) -> DataFrame:
    """Rebuild all five marts from the raw tables, publish them to the target and read them back.

    Returns the readback control totals for each ``mart`` and column. Raises
    ``ReadbackMismatchError`` with the mart's name if the rows read differ from those written.
    """
    target = target_from_environment(environ)
    totals = []
    for mart in get_marts_for_jobs(JOBS):
        with scratch_scope(spark):
            mart_df = materialize(
                mart.build(*read_tables(spark, data_dir, *mart.sources))
            )
            target.replace(mart.table, mart_df)
            totals.append(
                audit_readback(mart.table, mart_df, target.read(spark, mart.table))
            )
    return union_by_name(*totals)


def warehouse_readback_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the marts to the mock warehouse and verify that they read back unchanged."""
    settings = register_mock_warehouse(spark, resolve_output_dir(spark, out_dir))
    return publish_and_audit(spark, data_dir, settings)
