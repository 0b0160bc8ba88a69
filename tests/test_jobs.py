"""End-to-end tests for the three mart jobs, from CSV sources to published tables."""

import json
import logging
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from martsmith.marts import sql
from martsmith.plans.jobs import (
    publish_marts,
    run_business_job,
    run_delivery_job,
    run_sales_job,
)
from martsmith.plans.warehouse import refresh_warehouse, warehouse_readback_audit
from martsmith.quality.readback import ReadbackMismatchError, audit_readback
from martsmith.sinks.rehearsal import register_mock_warehouse
from martsmith.sinks.targets import (
    FolderTarget,
    WarehouseTarget,
    target_from_environment,
)
from martsmith.sources.csv_files import CsvFolder
from martsmith.sources.csv_records import MalformedCsvError
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    export_csv,
    query_duckdb,
)

MARTS = {
    "statewisecustomer": sql.STATEWISE_TOTAL,
    "statewisepayment": sql.STATEWISE_PAYMENTS,
    "categorywisereviewscore": sql.CATEGORY_REVIEWS,
    "delivery": sql.DELIVERY_TABLE,
    "sales": sql.SALES_TABLE,
}


class FailingTarget(FolderTarget):
    def replace(self, table, df):
        if table == "categorywisereviewscore":
            raise ConnectionError("the target went away")
        super().replace(table, df)


@pytest.fixture(scope="module")
def sources(spark, messy_dir, tmp_path_factory):
    return export_csv(spark, messy_dir, tmp_path_factory.mktemp("csv"))


@pytest.fixture
def stale_target(spark, tmp_path):
    target = FolderTarget(f"{tmp_path}/marts")
    for table in MARTS:
        target.replace(table, spark.range(0, 3, 1, 1).toDF("stale"))
    return target


def assert_published(spark, target, folder, tables):
    """Assert that the given tables match their reference SQL and all others are still stale."""
    for table, statement in MARTS.items():
        if table in tables:
            assert_matches_sql(target.read(spark, table), statement, folder)
        else:
            assert target.read(spark, table).columns == ["stale"]


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (run_business_job, list(MARTS)[:3]),
        (run_delivery_job, ["delivery"]),
        (run_sales_job, ["sales"]),
    ],
)
def test_job_overwrites_only_its_own_tables(
    spark, messy_dir, sources, stale_target, job, tables
):
    job(spark, sources, stale_target)
    assert_published(spark, stale_target, messy_dir, tables)


@pytest.mark.parametrize("keeps_journal", [False, True])
def test_interrupted_refresh_raises_and_completes_on_retry(
    spark, messy_dir, sources, stale_target, tmp_path, caplog, keeps_journal
):
    journal_path = f"{tmp_path}/journal" if keeps_journal else None
    with pytest.raises(ConnectionError):
        publish_marts(
            spark, sources, FailingTarget(stale_target.path), journal=journal_path
        )
    assert "could not publish categorywisereviewscore" in caplog.text
    assert_published(spark, stale_target, messy_dir, list(MARTS)[:2])

    replaced_tables = publish_marts(spark, sources, stale_target, journal=journal_path)
    assert replaced_tables == list(MARTS)[2 if keeps_journal else 0 :]
    assert_published(spark, stale_target, messy_dir, MARTS)


def test_interrupted_refresh_does_not_build_marts_for_later_jobs(
    spark, sources, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "martsmith"), pytest.raises(ConnectionError):
        publish_marts(spark, sources, FailingTarget(str(tmp_path)))
    assert [table for table in MARTS if f"building {table}" in caplog.text] == list(
        MARTS
    )[:3]


def test_missing_source_leaves_published_table_unchanged(spark, stale_target, tmp_path):
    with pytest.raises(AnalysisException):
        run_delivery_job(spark, f"{tmp_path}/nowhere", stale_target)
    assert stale_target.read(spark, "delivery").count() == 3


def test_invalid_date_leaves_published_table_unchanged(
    spark, sources, stale_target, tmp_path
):
    # This malformed export is synthetic test data.
    (tmp_path / "orders.csv").write_text(
        "order_id,order_purchase_timestamp\no1,2024-02-30\n"
    )
    folder = CsvFolder(sources, {"shop_orders": f"{tmp_path}/orders.csv"})
    with pytest.raises(
        MalformedCsvError, match="order_purchase_timestamp is no timestamp_ntz"
    ):
        run_delivery_job(spark, folder, stale_target)
    assert stale_target.read(spark, "delivery").count() == 3


def test_rejects_unknown_job(spark, sources, tmp_path):
    with pytest.raises(ValueError, match="unknown jobs"):
        publish_marts(spark, sources, FolderTarget(str(tmp_path)), ["sails"])


def test_schema_inference_produces_same_marts(spark, tmp_path):
    folder = data_dir("sf0.001")
    target = FolderTarget(f"{tmp_path}/marts")
    csv_dir = export_csv(spark, folder, tmp_path / "csv")
    publish_marts(spark, CsvFolder(csv_dir, infer_types=True), target)
    assert_published(spark, target, folder, MARTS)


def test_scheduled_refresh_requires_only_env_vars(spark, messy_dir, sources, tmp_path):
    environ = {"MARTSMITH_SOURCE_PATH": sources, "MARTSMITH_TARGET_PATH": str(tmp_path)}
    row_counts = [
        (table, len(query_duckdb(messy_dir, statement)))
        for table, statement in MARTS.items()
    ]
    assert_same_rows(refresh_warehouse(spark, environ), row_counts)


def test_refresh_overwrites_and_reads_via_connector(
    spark, messy_dir, sources, tmp_path
):
    environ = register_mock_warehouse(spark, str(tmp_path)) | {
        "MARTSMITH_SOURCE_PATH": sources
    }
    target = target_from_environment(environ)
    assert isinstance(target, WarehouseTarget)
    target.replace("sales", spark.range(0, 3, 1, 1).toDF("stale"))
    row_counts = [
        (table, len(query_duckdb(messy_dir, statement)))
        for table, statement in MARTS.items()
    ]
    assert_same_rows(refresh_warehouse(spark, environ), row_counts)


def test_readback_control_totals_match_reference_sql(check_everywhere):
    check_everywhere(warehouse_readback_audit, sql.MART_CONTROL_TOTALS)


@pytest.mark.parametrize(
    "returned",
    [
        [("ab", 1)],
        [("ab", 1), (None, 2), (None, 2)],
        [("ab", 1), ("", 2)],
        [("ab", 2), (None, 1)],
    ],
    ids=["lost", "doubled", "null_as_empty_text", "same_totals"],
)
def test_readback_mismatch_raises_with_mart_name(spark, returned):
    mart_df = spark.createDataFrame([("ab", 1), (None, 2)], "name string, total int")
    with pytest.raises(ReadbackMismatchError, match="some_mart came back changed"):
        audit_readback(
            "some_mart",
            mart_df,
            spark.createDataFrame(returned, "NAME string, TOTAL long"),
        )


def test_connector_uses_overwrite_mode_and_options_are_not_logged(
    spark, messy_dir, sources, tmp_path, caplog
):
    class Receipts(DataSource):
        """Mock warehouse connector that records its options, write mode and row count."""

        def writer(self, schema, overwrite):
            return ReceiptWriter({**self.options, "overwrite": overwrite})

    class ReceiptWriter(DataSourceWriter):
        def __init__(self, request):
            self.request = request

        def write(self, rows):
            message = WriterCommitMessage()
            message.rows = sum(1 for _ in rows)
            return message

        def commit(self, messages):
            receipt = {
                **self.request,
                "rows": sum(message.rows for message in messages),
            }
            Path(receipt.pop("url")).write_text(json.dumps(receipt))

    spark.dataSource.register(Receipts)
    # The password is a dummy value for this test.
    options = {"url": f"{tmp_path}/receipt.json", "password": "made-up"}
    with caplog.at_level(logging.INFO, "martsmith"):
        run_delivery_job(
            spark, sources, WarehouseTarget("Receipts", options, schema="shop")
        )
    assert json.loads(Path(options["url"]).read_text()) == {
        "dbtable": "shop.delivery",
        "password": "made-up",
        "overwrite": True,
        "rows": len(query_duckdb(messy_dir, sql.DELIVERY_TABLE)),
    }
    assert "replaced delivery" in caplog.text and "made-up" not in caplog.text
