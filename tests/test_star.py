from martsmith.marts import sql
from martsmith.marts.star import sales_star_schema
from martsmith.sources.schemas import CUSTOMERS, ITEMS, ORDERS, PRODUCTS
from tests.support import parse_date, order, collect_sorted_rows, write_tables

TABLES = ["fact_sales", "dim_customer", "dim_product", "dim_seller", "dim_date"]


def test_fact_table_matches_reference_sql(check_everywhere):
    check_everywhere(sales_star_schema, sql.SALES_FACTS)


def test_reload_preserves_surrogate_keys_and_is_idempotent(spark, tmp_path):
    def run_load(load_name: str, customers: list[tuple]) -> dict[str, list]:
        source_tables = {
            ORDERS: [
                order("o1", "m", bought="2024-02-28 23:59"),
                order("o2", "a", bought="2024-03-01"),
                order("o3", None),
                order("without items", "m", bought="2020-01-01"),
            ],
            ITEMS: [
                ("o1", 1, "toy", "gone", None, 2.5),
                ("o2", 1),
                ("o3", 1),
                ("no order", 1),
            ]
            * 2,
            PRODUCTS: [("toy",), ("hoe",)],
            CUSTOMERS: customers,
        }
        sales_star_schema(
            spark, write_tables(tmp_path / load_name, source_tables), f"{tmp_path}/star"
        )
        return {
            table: collect_sorted_rows(spark.read.parquet(f"{tmp_path}/star/{table}"))
            for table in TABLES
        }

    first_load = run_load("first", [("m", "old"), ("m", "old"), ("Z", "leaves")])
    assert first_load["fact_sales"] == [
        ("o1", 1, 20240228, 2, 2, 0, 2.5, None),
        ("o2", 1, 20240301, 0, 0, 0, None, None),
        ("o3", 1, 0, 0, 0, 0, None, None),
    ]
    assert [row[0] for row in first_load["dim_date"]] == [
        0,
        20240228,
        20240229,
        20240301,
    ]
    assert first_load["dim_date"][2] == (
        20240229,
        parse_date("2024-02-29"),
        2024,
        1,
        2,
        29,
        4,
    )
    assert first_load["dim_seller"] == [(0, None, None, None, None)]

    customers = [("m", "new"), ("b", None), ("a", None)]
    second_load = run_load("second", customers)
    expected_members = [
        (0, None, None),
        (1, "Z", "leaves"),
        (2, "m", "new"),
        (3, "a", None),
        (4, "b", None),
    ]
    assert [row[:3] for row in second_load["dim_customer"]] == expected_members
    assert [row[3] for row in second_load["fact_sales"]] == [2, 3, 0]
    assert run_load("third", customers) == second_load
