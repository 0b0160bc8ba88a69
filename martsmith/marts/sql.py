"""Reference DuckDB SQL for the marts, over the raw tables. Tests compare job output to these."""

STATEWISE_TOTAL = """
SELECT customer_state, count(customer_id) AS total_customers
FROM shop_customers GROUP BY ALL ORDER BY customer_state NULLS FIRST
"""

PAYMENT_USAGE = """
SELECT customer_state, payment_type, count(*) AS uses,
    count(*) / sum(count(*)) OVER (PARTITION BY customer_state) AS share,
    row_number() OVER (
        PARTITION BY customer_state ORDER BY count(*) DESC, payment_type DESC NULLS LAST
    )::INTEGER AS type_rank
FROM shop_customers JOIN shop_orders USING (customer_id) JOIN order_payments USING (order_id)
GROUP BY customer_state, payment_type
"""

STATEWISE_PAYMENTS = f"""
SELECT customer_state, payment_type FROM ({PAYMENT_USAGE})
WHERE type_rank = 1 ORDER BY customer_state NULLS FIRST
"""

CATEGORY_REVIEWS = """
SELECT product_category_name, count(review_score) AS score
FROM order_items JOIN products USING (product_id) LEFT JOIN order_reviews USING (order_id)
GROUP BY ALL ORDER BY score DESC
"""

DELIVERY_JOIN = "SELECT * FROM shop_orders JOIN order_items USING (order_id)"

DELIVERY_SELECT = f"""
SELECT order_id, customer_id,
    order_purchase_timestamp AS order_purchase_date,
    order_delivered_customer_date AS delivered_date,
    order_estimated_delivery_date AS expected_delivery_date,
    product_id, seller_id
FROM ({DELIVERY_JOIN})
"""

DELIVERY_DATES = f"""
SELECT * REPLACE (
    order_purchase_date::DATE AS order_purchase_date,
    delivered_date::DATE AS delivered_date,
    expected_delivery_date::DATE AS expected_delivery_date
) FROM ({DELIVERY_SELECT})
"""

DELIVERY_METRICS = f"""
SELECT *, (delivered_date - order_purchase_date)::INTEGER AS delivery_time_days,
    (delivered_date - expected_delivery_date)::INTEGER AS delivery_delay_days
FROM ({DELIVERY_DATES})
"""

DELIVERY_TABLE = f"""
SELECT order_id, customer_id, product_id, seller_id, delivery_time_days, delivery_delay_days
FROM ({DELIVERY_METRICS})
"""

SALES_JOIN = """
SELECT order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
    order_estimated_delivery_date, product_id, seller_id, price
FROM shop_orders LEFT JOIN order_items USING (order_id)
"""

SALES_CATEGORY = f"""
SELECT order_id AS sales_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
    order_estimated_delivery_date, seller_id, price,
    product_category_name AS product_category, product_photos_qty AS unit_sold
FROM ({SALES_JOIN}) LEFT JOIN products USING (product_id)
"""

SALES_ITEM_DETAIL = f"""
SELECT sales_id, customer_id, seller_id, price, product_category, unit_sold,
    order_purchase_timestamp::DATE AS date
FROM ({SALES_CATEGORY})
"""

SALES_TABLE = """
SELECT customer_id, order_id AS sales_id, seller_id, product_category_name AS product_category,
    order_purchase_timestamp::DATE AS date, payment_value AS revenue,
    customer_city AS city, customer_state AS state
FROM shop_orders
LEFT JOIN order_items USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN order_payments USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
"""

# Shared CTEs: the deduplicated raw tables, with commonly used derived columns.
DISTINCT_SOURCES = """
placed AS (
    SELECT DISTINCT *,
        order_purchase_timestamp::DATE AS purchase_date,
        date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
        (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INTEGER AS days,
        (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER
            AS delay
    FROM shop_orders
),
sold AS (
    SELECT DISTINCT *, coalesce(round(price * 100), 0)::BIGINT AS price_cents,
        coalesce(round(freight_value * 100), 0)::BIGINT AS freight_cents
    FROM order_items
),
paid AS (
    SELECT DISTINCT *, coalesce(round(payment_value * 100), 0)::BIGINT AS cents FROM order_payments
),
reviews AS (SELECT DISTINCT * FROM order_reviews),
scored AS (SELECT * FROM reviews WHERE review_score BETWEEN 1 AND 5),
accounts AS (SELECT DISTINCT * FROM shop_customers)
"""

ORDER_SUMMARY = f"""
WITH {DISTINCT_SOURCES}
SELECT o.order_id, customer_state, purchase_date, goods.*, money.*,
    (SELECT avg(review_score) FROM scored WHERE order_id = o.order_id) AS mean_score,
    days AS delivery_time_days
FROM placed o LEFT JOIN accounts USING (customer_id),
LATERAL (
    SELECT count(*) AS item_count, count(DISTINCT seller_id) AS seller_count,
        coalesce(sum(price_cents), 0)::BIGINT AS price_cents,
        coalesce(sum(freight_cents), 0)::BIGINT AS freight_cents
    FROM sold WHERE sold.order_id = o.order_id
) goods,
LATERAL (
    SELECT coalesce(sum(cents), 0)::BIGINT AS paid_cents,
        coalesce(list_sort(list_distinct(list(payment_type))), []) AS payment_types
    FROM paid WHERE paid.order_id = o.order_id
) money
"""

SALES_ALLOCATED_REVENUE = f"""
WITH {DISTINCT_SOURCES},
weighed AS (
    SELECT *, CASE WHEN max(price_cents + freight_cents) OVER (PARTITION BY order_id) > 0
            THEN greatest(price_cents + freight_cents, 0) ELSE 1 END AS weight,
        (SELECT coalesce(sum(cents), 0) FROM paid WHERE order_id = sold.order_id) AS amount
    FROM sold
),
totalled AS (SELECT *, sum(weight) OVER (PARTITION BY order_id) AS total FROM weighed),
divided AS (SELECT *, (amount * weight % total + total) % total AS remainder FROM totalled)
SELECT order_id, order_item_id, product_id, seller_id,
    ((amount * weight - remainder) // total + (
        row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, order_item_id)
        <= sum(remainder) OVER (PARTITION BY order_id) // total
    )::INTEGER)::BIGINT AS revenue_cents
FROM divided
"""

SALES_FACTS = """
WITH customer_keys AS (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS key
    FROM (SELECT DISTINCT customer_id FROM shop_customers)
),
product_keys AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS key FROM products),
seller_keys AS (SELECT seller_id, row_number() OVER (ORDER BY seller_id) AS key FROM sellers)
SELECT DISTINCT order_id, order_item_id,
    coalesce(strftime(order_purchase_timestamp, '%Y%m%d')::INTEGER, 0) AS date_key,
    coalesce(c.key, 0) AS customer_key, coalesce(p.key, 0) AS product_key,
    coalesce(s.key, 0) AS seller_key, price, freight_value
FROM order_items JOIN shop_orders USING (order_id)
LEFT JOIN customer_keys c USING (customer_id)
LEFT JOIN product_keys p USING (product_id)
LEFT JOIN seller_keys s USING (seller_id)
"""

_MART_COLUMNS = {
    "statewisecustomer": (STATEWISE_TOTAL, "customer_state total_customers"),
    "statewisepayment": (STATEWISE_PAYMENTS, "customer_state payment_type"),
    "categorywisereviewscore": (CATEGORY_REVIEWS, "product_category_name score"),
    "delivery": (
        DELIVERY_TABLE,
        "order_id customer_id product_id seller_id delivery_time_days delivery_delay_days",
    ),
    "sales": (
        SALES_TABLE,
        "customer_id sales_id seller_id product_category date revenue city state",
    ),
}
_CONTROL_VALUES = {
    "total_customers": "total_customers",
    "score": "score",
    "delivery_time_days": "delivery_time_days",
    "delivery_delay_days": "delivery_delay_days",
    "date": "date - DATE '1970-01-01'",
    "revenue": "round(revenue * 100)::BIGINT",
}

MART_CONTROL_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{mart}' AS mart, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count,
        coalesce(sum({_CONTROL_VALUES.get(column, f"length({column})")}), 0)::BIGINT
            AS control_total
    FROM ({query})
    """
    for mart, (query, columns) in _MART_COLUMNS.items()
    for column in columns.split()
)
