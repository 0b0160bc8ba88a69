"""Tests for file ingestion. All exports here, valid or malformed, are synthetic."""

import csv
import io

from pyspark.sql import functions as F

from martsmith.ingest import delivery, inspection, loads, sql
from martsmith.sources.landing import split_records
from martsmith.sources.schemas import LANDING_FILES, MART_SOURCES, REVIEWS
from martsmith.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    create_source_df,
    make_landed_file,
    parametrize_queries,
)

CUSTOMER_EXPORT = make_landed_file(
    1, "shop_customers", "CUSTOMER_ID,customer_zip_code_prefix\nc1,01234\n"
)
PAYMENT_EXPORT = make_landed_file(
    2, "order_payments", 'order_id,payment_value\no1,1.5\no2\n,x\no3,"1,5"'
)


@parametrize_queries(
    (loads.csv_sources_load, sql.CSV_SOURCES_LOAD),
    (loads.csv_orders_load, sql.CSV_ORDERS_LOAD),
    (loads.csv_reviews_load, sql.CSV_REVIEWS_LOAD),
    (inspection.csv_schema_inference, sql.CSV_SCHEMA_INFERENCE),
    (inspection.csv_header_drift, sql.CSV_HEADER_DRIFT),
    (inspection.strict_date_parsing, sql.STRICT_DATE_PARSING),
    (inspection.landing_file_arrivals, sql.LANDING_FILE_ARRIVALS),
    (delivery.delivery_job_from_files, sql.DELIVERY_JOB_FROM_FILES),
)
def test_load_matches_reference_sql(check_everywhere, query, statement):
    check_everywhere(query, statement)


def test_split_records_matches_stdlib_csv_reader(spark, any_dir):
    files_df = read_table(spark, any_dir, LANDING_FILES)
    expected = []
    for file in files_df.collect():
        records = csv.reader(
            io.StringIO(file.content.removeprefix("\ufeff"), newline="")
        )
        expected += [
            (file.file_id, *indexed) for indexed in enumerate(filter(None, records))
        ]
    assert_same_rows(
        split_records(files_df).select("file_id", "position", "fields"), expected
    )


def test_unescaped_quote_and_large_field_do_not_corrupt_other_records(spark, tmp_path):
    comment = 'a "word",\r\n\r\n\\' * 50_000
    escaped_comment = comment.replace('"', '""')
    content = f'review_id,review_comment_message\nr1,5" nails\nr2,"{escaped_comment}"\nr3,fine'
    files_df = create_source_df(
        spark, LANDING_FILES, make_landed_file(1, REVIEWS.name, content)
    )
    loaded_df = loads.load_source(files_df, REVIEWS, str(tmp_path))
    assert_same_rows(
        loaded_df.select("review_id", "review_comment_message"),
        [("r1", '5" nails'), ("r2", comment), ("r3", "fine")],
    )


def test_quarantines_invalid_records_with_reason_and_raw_text(spark, tmp_path):
    files_df = create_source_df(spark, LANDING_FILES, CUSTOMER_EXPORT, PAYMENT_EXPORT)
    loads.load_new_files(files_df, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select(
            "file_id", "reason", "record"
        ),
        [
            (2, "wrong_width", "o2"),
            (2, "missing_id", ",x"),
            (2, "bad_value", 'o3,"1,5"'),
        ],
    )
    tables = {s.name: spark.read.parquet(f"{tmp_path}/{s.name}") for s in MART_SOURCES}
    assert all(
        tables[s.name].select(*s.columns).schema == s.schema for s in MART_SOURCES
    )
    assert_same_rows(
        tables["shop_customers"].select("customer_zip_code_prefix"), [("01234",)]
    )
    assert_same_rows(tables["order_payments"].select("payment_value"), [(1.5,)])


def test_loads_each_file_exactly_once_across_reruns_and_crashes(spark, tmp_path):
    def load(*files):
        return loads.load_new_files(
            create_source_df(spark, LANDING_FILES, *files), str(tmp_path)
        )

    load(CUSTOMER_EXPORT)
    load(CUSTOMER_EXPORT, PAYMENT_EXPORT)
    # Simulate a crash just before the run commits its final write, the ledger.
    (tmp_path / "ledger" / "batch=1" / "_SUCCESS").unlink()
    load(CUSTOMER_EXPORT, PAYMENT_EXPORT)
    ledger_df = load(CUSTOMER_EXPORT, PAYMENT_EXPORT)

    assert_same_rows(ledger_df.drop("source_name"), [(1, 1, 0, 0, 0), (2, 1, 1, 1, 1)])
    for table, batch_id, count in [("shop_customers", 0, 1), ("order_payments", 1, 1)]:
        counts_df = (
            spark.read.parquet(f"{tmp_path}/{table}").groupBy("batch").agg(F.count("*"))
        )
        assert_same_rows(counts_df, [(batch_id, count)])
    assert not (tmp_path / "ledger" / "batch=2").exists()
