"""Reference DuckDB queries over the raw tables, used by the tests to verify the audit jobs."""

from martsmith.marts.sql import DISTINCT_SOURCES, SALES_TABLE
from martsmith.sources.schemas import DOUBLE, INT, MART_SOURCES, TEXT, TIMESTAMP_NTZ

_COLUMN_PROFILE = """
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
    max(length({text}::VARCHAR))::INTEGER AS max_length,
    min({number}::DOUBLE) AS min_number, max({number}::DOUBLE) AS max_number,
    min({time}::TIMESTAMP) AS min_time, max({time}::TIMESTAMP) AS max_time
FROM {table}
"""

SOURCE_COLUMN_PROFILE = "UNION ALL".join(
    _COLUMN_PROFILE.format(
        table=source.name,
        column=column.name,
        text=column.name if column.dataType == TEXT else "NULL",
        number=column.name if column.dataType in (INT, DOUBLE) else "NULL",
        time=column.name if column.dataType == TIMESTAMP_NTZ else "NULL",
    )
    for source in MART_SOURCES
    for column in source.schema
)

SOURCE_KEY_AUDIT = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, {key_id} AS key_id, {key_number}::INTEGER AS key_number,
        count(*) AS row_count, count(DISTINCT t) AS versions
    FROM {table} t GROUP BY 1, 2, 3 HAVING count(*) > 1
    """
    for table, key_id, key_number in [
        ("shop_orders", "order_id", "NULL"),
        ("order_items", "order_id", "order_item_id"),
        ("order_payments", "order_id", "payment_sequential"),
        ("order_reviews", "review_id", "NULL"),
        ("products", "product_id", "NULL"),
        ("shop_customers", "customer_id", "NULL"),
    ]
)

JOIN_COVERAGE_AUDIT = "UNION ALL".join(
    f"""
    SELECT '{left}' AS from_table, '{right}' AS to_table,
        count(*) FILTER (id IS NULL) AS null_id_rows,
        count(id) FILTER (matches = 0) AS unmatched_rows,
        count(*) FILTER (matches = 1) AS single_match_rows,
        count(*) FILTER (matches > 1) AS multi_match_rows,
        coalesce(sum(matches), 0)::BIGINT AS matched_pairs
    FROM (
        SELECT {key} AS id, (SELECT count(*) FROM {right} WHERE {key} = o.{key}) AS matches
        FROM {left} o
    )
    """
    for *tables, key in [
        ("shop_orders", "shop_customers", "customer_id"),
        ("shop_orders", "order_items", "order_id"),
        ("shop_orders", "order_payments", "order_id"),
        ("order_items", "order_reviews", "order_id"),
        ("order_items", "products", "product_id"),
    ]
    for left, right in (tables, tables[::-1])
)

ORDER_TIMELINE_VIOLATIONS = """
WITH o(order_id, customer_id, status, purchase, approved, shipped, delivered, estimated) AS (
    SELECT DISTINCT * FROM shop_orders
)
SELECT order_id, rule, floor(epoch(gap))::BIGINT AS gap_seconds FROM (
    SELECT order_id, 'approved_before_purchase' AS rule, purchase - approved AS gap
    FROM o WHERE approved < purchase
    UNION ALL SELECT order_id, 'shipped_before_approved', approved - shipped
    FROM o WHERE shipped < approved
    UNION ALL SELECT order_id, 'delivered_before_shipped', shipped - delivered
    FROM o WHERE delivered < shipped
    UNION ALL SELECT order_id, 'delivered_before_purchase', purchase - delivered
    FROM o WHERE delivered < purchase
    UNION ALL SELECT order_id, 'no_purchase_time', NULL FROM o WHERE purchase IS NULL
    UNION ALL SELECT order_id, 'delivered_without_time', NULL
    FROM o WHERE status = 'delivered' AND delivered IS NULL
    UNION ALL SELECT order_id, 'time_without_delivered', NULL
    FROM o WHERE status IS DISTINCT FROM 'delivered' AND delivered IS NOT NULL
)
"""

_CHECKED_ITEMS = """
SELECT order_id, order_item_id, [reason FOR reason IN [
    CASE WHEN NOT EXISTS (FROM shop_orders WHERE order_id = i.order_id) THEN 'unknown_order' END,
    CASE WHEN NOT EXISTS (FROM products WHERE product_id = i.product_id) THEN 'unknown_product' END,
    CASE WHEN NOT EXISTS (FROM sellers WHERE seller_id = i.seller_id) THEN 'unknown_seller' END,
    CASE WHEN price IS NULL OR price <= 0 THEN 'bad_price' END,
    CASE WHEN freight_value IS NULL OR freight_value < 0 THEN 'bad_freight' END
] IF reason IS NOT NULL] AS reasons, copies
FROM (SELECT *, count(*) AS copies FROM order_items GROUP BY ALL) i
"""

ORDER_ITEMS_QUARANTINE = f"SELECT * FROM ({_CHECKED_ITEMS}) WHERE reasons <> []"

PRICE_OUTLIERS = f"""
WITH {DISTINCT_SOURCES}
SELECT order_id, order_item_id, product_id, price_cents,
    median(price_cents) OVER product AS median_cents,
    CASE WHEN price_cents > median_cents THEN 'high' ELSE 'low' END AS direction
FROM sold WHERE product_id IS NOT NULL AND price IS NOT NULL
WINDOW product AS (PARTITION BY product_id)
QUALIFY count(*) OVER product >= 5 AND median_cents > 0
    AND price_cents NOT BETWEEN median_cents / 5 AND median_cents * 5
"""

PAYMENT_RECONCILIATION = f"""
WITH {DISTINCT_SOURCES},
bills AS (SELECT order_id, sum(price_cents + freight_cents) AS bill FROM sold GROUP BY ALL),
receipts AS (SELECT order_id, sum(cents) AS receipt FROM paid GROUP BY ALL)
SELECT order_id, coalesce(bill, 0)::BIGINT AS billed_cents,
    coalesce(receipt, 0)::BIGINT AS paid_cents, paid_cents - billed_cents AS difference_cents,
    CASE WHEN bill IS NULL THEN 'no_items' WHEN receipt IS NULL THEN 'no_payments'
        WHEN receipt = bill THEN 'matched' WHEN receipt > bill THEN 'overpaid'
        ELSE 'underpaid' END AS verdict
FROM bills FULL JOIN receipts USING (order_id)
"""

SALES_FANOUT_AUDIT = f"""
WITH {DISTINCT_SOURCES},
mart AS (
    SELECT date_trunc('month', date)::DATE AS month, count(*) AS mart_rows,
        sum(coalesce(round(revenue * 100), 0)::BIGINT)::BIGINT AS mart_revenue_cents
    FROM ({SALES_TABLE}) GROUP BY ALL
),
truth AS (
    SELECT purchase_month, count(DISTINCT order_id) AS order_count,
        coalesce(sum(cents), 0)::BIGINT AS paid_cents
    FROM placed LEFT JOIN paid USING (order_id) GROUP BY ALL
)
SELECT purchase_month, order_count, mart_rows, mart_revenue_cents, paid_cents,
    mart_revenue_cents - paid_cents AS overstated_cents
FROM truth JOIN mart ON month IS NOT DISTINCT FROM purchase_month
"""

LATEST_REVIEW_PER_ORDER = f"""
WITH {DISTINCT_SOURCES}
SELECT order_id, review_id, review_score, review_answer_timestamp,
    count(*) OVER (PARTITION BY order_id) AS review_count
FROM reviews WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_id DESC, review_score DESC NULLS LAST
) = 1
"""

CITY_NAME_CLEANUP = rf"""
WITH {DISTINCT_SOURCES},
keyed AS (
    SELECT *, count(*) OVER (PARTITION BY customer_state, customer_city) AS users,
        regexp_replace(lower(strip_accents(customer_city)), '[ \t\r\n]+', ' ', 'g') AS plain,
        nullif(trim(plain, ' '), '') AS city_key
    FROM accounts
)
SELECT customer_id, customer_state, city_key, CASE WHEN city_key IS NOT NULL THEN
    first(customer_city)
        OVER (PARTITION BY customer_state, city_key ORDER BY users DESC, customer_city)
    END AS standard_city
FROM keyed
"""

CATEGORY_NAME_CLEANUP = r"""
WITH keyed AS (
    SELECT *, count(*) OVER (PARTITION BY product_category_name) AS users,
        lower(strip_accents(product_category_name)) AS plain,
        trim(regexp_replace(plain, '[ \t\r\n]+', ' ', 'g'), ' ') AS category_key
    FROM products
)
SELECT product_id, product_category_name, CASE WHEN category_key <> '' THEN
    first(product_category_name)
        OVER (PARTITION BY category_key ORDER BY users DESC, product_category_name)
    END AS standard_category
FROM keyed
"""
