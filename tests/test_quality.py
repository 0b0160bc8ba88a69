from martsmith.quality import audits, cleanup, reconciliation, sql, validation
from martsmith.sources.schemas import CUSTOMERS, ITEMS
from martsmith.sources.tables import read_table
from tests.support import assert_same_rows, create_source_df, parametrize_queries


@parametrize_queries(
    (audits.source_column_profile, sql.SOURCE_COLUMN_PROFILE),
    (audits.source_key_audit, sql.SOURCE_KEY_AUDIT),
    (audits.join_coverage_audit, sql.JOIN_COVERAGE_AUDIT),
    (validation.order_timeline_violations, sql.ORDER_TIMELINE_VIOLATIONS),
    (validation.order_items_quarantine, sql.ORDER_ITEMS_QUARANTINE),
    (validation.price_outliers, sql.PRICE_OUTLIERS),
    (reconciliation.payment_reconciliation, sql.PAYMENT_RECONCILIATION),
    (reconciliation.sales_fanout_audit, sql.SALES_FANOUT_AUDIT),
    (cleanup.latest_review_per_order, sql.LATEST_REVIEW_PER_ORDER),
    (cleanup.city_name_cleanup, sql.CITY_NAME_CLEANUP),
    (cleanup.category_name_cleanup, sql.CATEGORY_NAME_CLEANUP),
)
def test_audit_matches_reference_sql(check_everywhere, query, statement):
    check_everywhere(query, statement)


def test_each_item_is_written_once_to_clean_or_quarantine_table(
    spark, messy_dir, tmp_path
):
    validation.order_items_quarantine(spark, messy_dir, str(tmp_path))
    clean_df = spark.read.parquet(f"{tmp_path}/order_items_clean")
    quarantine_df = spark.read.parquet(f"{tmp_path}/order_items_quarantine")
    assert not clean_df.isEmpty() and not quarantine_df.isEmpty()
    assert quarantine_df.columns == [*ITEMS.columns, "reasons", "copies"]
    assert_same_rows(
        clean_df.unionByName(quarantine_df.select(*ITEMS.columns)),
        read_table(spark, messy_dir, ITEMS).distinct(),
    )


def test_standardise_cities_uses_most_frequent_spelling_per_state(spark):
    # The misspellings are synthetic test data.
    addresses = [
        ("São Luís", "MA"),
        ("São Luís", "MA"),
        (" SAO\tLUIS\n", "MA"),
        ("Sa\N{COMBINING TILDE}o Luis", "PI"),
        ("  ", "MA"),
    ]
    customer_rows = (
        (f"c{index}", None, None, *address) for index, address in enumerate(addresses)
    )
    assert_same_rows(
        cleanup.standardise_cities(create_source_df(spark, CUSTOMERS, *customer_rows)),
        [
            ("c0", "MA", "sao luis", "São Luís"),
            ("c1", "MA", "sao luis", "São Luís"),
            ("c2", "MA", "sao luis", "São Luís"),
            ("c3", "PI", "sao luis", "Sa\N{COMBINING TILDE}o Luis"),
            ("c4", "MA", None, None),
        ],
    )


def test_prices_at_exactly_five_times_median_are_not_outliers(spark):
    prices = [10.0, 10.0, 10.0, 50.0, 50.01, 2.0, 1.99]
    item_rows = (
        ("o1", item_id, "p", "s", None, price) for item_id, price in enumerate(prices)
    )
    outliers_df = validation.find_price_outliers(
        create_source_df(spark, ITEMS, *item_rows)
    )
    assert_same_rows(
        outliers_df.select("price_cents", "direction"), [(5001, "high"), (199, "low")]
    )
