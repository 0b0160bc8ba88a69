"""Reference DuckDB SQL for the reports, run on the raw tables to validate the jobs in tests.

The queries favor simplicity over performance, using pairwise joins and full group sorts, so they
are only suitable for small datasets.
"""

from martsmith.marts.sql import DISTINCT_SOURCES

REVENUE_CUBE = f"""
WITH {DISTINCT_SOURCES}
SELECT grouping(purchase_month, customer_state, product_category_name)::INTEGER AS rolled_up,
    purchase_month, customer_state, product_category_name, count(*) AS item_count,
    count(DISTINCT order_id) AS order_count, sum(price_cents)::BIGINT AS price_cents,
    sum(freight_cents)::BIGINT AS freight_cents
FROM sold JOIN placed USING (order_id)
LEFT JOIN accounts USING (customer_id) LEFT JOIN products USING (product_id)
GROUP BY CUBE (purchase_month, customer_state, product_category_name) HAVING count(*) > 0
"""

DAILY_REVENUE_TREND = f"""
WITH {DISTINCT_SOURCES},
busy AS (
    SELECT customer_state AS state, purchase_date AS day, count(DISTINCT order_id) AS orders,
        sum(cents) AS cents
    FROM placed LEFT JOIN paid USING (order_id) LEFT JOIN accounts USING (customer_id)
    WHERE purchase_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT state AS customer_state,
        unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS purchase_date
    FROM busy GROUP BY state
)
SELECT customer_state, purchase_date, coalesce(orders, 0) AS order_count,
    coalesce(cents, 0)::BIGINT AS paid_cents,
    (sum(paid_cents) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS week_cents,
    (sum(paid_cents) OVER by_day)::BIGINT AS running_cents
FROM calendar LEFT JOIN busy ON state IS NOT DISTINCT FROM customer_state AND day = purchase_date
WINDOW by_day AS (PARTITION BY customer_state ORDER BY purchase_date)
"""

CATEGORY_MONTHLY_GROWTH = f"""
WITH {DISTINCT_SOURCES},
monthly AS (
    SELECT product_category_name AS category, purchase_month AS month,
        sum(price_cents)::BIGINT AS cents
    FROM sold JOIN placed USING (order_id) LEFT JOIN products USING (product_id)
    WHERE purchase_month IS NOT NULL GROUP BY ALL
)
SELECT m.category AS product_category_name, m.month AS purchase_month, m.cents AS price_cents,
    m.cents / nullif(sum(m.cents) OVER (PARTITION BY m.month), 0) AS month_share,
    (m.cents - p.cents) / nullif(p.cents, 0) AS month_growth,
    (m.cents - y.cents) / nullif(y.cents, 0) AS year_growth
FROM monthly m
LEFT JOIN monthly p
    ON p.category IS NOT DISTINCT FROM m.category AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN monthly y
    ON y.category IS NOT DISTINCT FROM m.category AND y.month = m.month - INTERVAL 1 YEAR
"""

INSTALLMENT_SCHEDULE = f"""
WITH {DISTINCT_SOURCES},
installments AS (
    SELECT purchase_month, payment_type, cents, greatest(coalesce(payment_installments, 1), 1) AS n,
        unnest(range(n)) AS k
    FROM paid JOIN placed USING (order_id)
    WHERE payment_value IS NOT NULL AND purchase_month IS NOT NULL
)
SELECT (purchase_month + to_months(k::INTEGER))::DATE AS due_month, payment_type,
    count(*) AS installment_count,
    sum(cents // n + CASE k WHEN 0 THEN cents % n ELSE 0 END)::BIGINT AS due_cents
FROM installments GROUP BY ALL
"""

TOP_PRODUCTS_PER_STATE_CATEGORY = f"""
WITH {DISTINCT_SOURCES}
SELECT customer_state, product_category_name, row_number() OVER (
        PARTITION BY customer_state, product_category_name
        ORDER BY count(*) DESC, sum(price_cents) DESC, product_id
    )::INTEGER AS product_rank,
    product_id, count(*) AS item_count, sum(price_cents)::BIGINT AS price_cents
FROM sold JOIN products USING (product_id) JOIN placed USING (order_id)
JOIN accounts USING (customer_id)
GROUP BY customer_state, product_category_name, product_id QUALIFY product_rank <= 3
"""

PRODUCT_ABC_CLASSES = f"""
WITH {DISTINCT_SOURCES},
sales AS (
    SELECT product_id, coalesce(sum(price_cents) FILTER (price > 0), 0)::BIGINT AS price_cents
    FROM products LEFT JOIN sold USING (product_id) GROUP BY ALL
)
SELECT *, row_number() OVER ranked AS sales_rank,
    (sum(price_cents) OVER ranked)::BIGINT AS running_cents,
    CASE WHEN 100 * (running_cents - price_cents) < 80 * sum(price_cents) OVER () THEN 'A'
        WHEN 100 * (running_cents - price_cents) < 95 * sum(price_cents) OVER () THEN 'B'
        ELSE 'C' END AS abc_class
FROM sales WINDOW ranked AS (ORDER BY price_cents DESC, product_id)
"""

_ZIP_POSITIONS = """
points AS (
    SELECT *, geolocation_zip_code_prefix AS zip, radians(geolocation_lat) AS lat,
        radians(geolocation_lng) AS lng
    FROM (SELECT DISTINCT * FROM geolocation) WHERE lat IS NOT NULL AND lng IS NOT NULL
),
positions AS (SELECT zip, median(lat) AS lat, median(lng) AS lng FROM points GROUP BY zip)
"""

_HAVERSINE_KM = """
2 * 6371 * asin(sqrt(
    sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2
))
"""

SALES_WITH_LOCATIONS = f"""
WITH {DISTINCT_SOURCES}, {_ZIP_POSITIONS}
SELECT order_id, order_item_id, seller_id, seller_city, seller_state, customer_state,
    {_HAVERSINE_KM} AS distance_km
FROM sold JOIN placed USING (order_id)
LEFT JOIN accounts USING (customer_id) LEFT JOIN sellers USING (seller_id)
LEFT JOIN positions a ON a.zip = seller_zip_code_prefix
LEFT JOIN positions b ON b.zip = customer_zip_code_prefix
"""

FREIGHT_BY_DISTANCE = f"""
WITH {DISTINCT_SOURCES}
SELECT (floor(distance_km / 250) * 250)::INTEGER AS from_km, count(*) AS item_count,
    sum(price_cents)::BIGINT AS price_cents, sum(freight_cents)::BIGINT AS freight_cents,
    sum(freight_cents) / nullif(sum(price_cents), 0) AS freight_per_price
FROM sold JOIN ({SALES_WITH_LOCATIONS}) USING (order_id, order_item_id) GROUP BY from_km
"""

GEOLOCATION_OUTLIERS = f"""
WITH {_ZIP_POSITIONS}
SELECT DISTINCT zip AS zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
    {_HAVERSINE_KM} AS distance_km
FROM points a JOIN positions b USING (zip) WHERE distance_km > 100
"""

DELIVERY_LANE_PERCENTILES = f"""
WITH {DISTINCT_SOURCES}
SELECT seller_state, customer_state, count(*) AS item_count, avg(days) AS mean_days,
    list_sort(list(days))[(50 * count(*) + 99) // 100] AS p50_days,
    list_sort(list(days))[(90 * count(*) + 99) // 100] AS p90_days,
    list_sort(list(days))[(99 * count(*) + 99) // 100] AS p99_days,
    count(*) FILTER (delay > 0) AS late_items
FROM sold JOIN placed USING (order_id)
LEFT JOIN accounts USING (customer_id) LEFT JOIN sellers USING (seller_id)
WHERE days >= 0 GROUP BY seller_state, customer_state
"""

FULFILMENT_STAGE_DURATIONS = f"""
WITH {DISTINCT_SOURCES},
durations AS (
    SELECT purchase_month, unnest(['approval', 'handling', 'transit']) AS stage, epoch(unnest([
        order_approved_at - order_purchase_timestamp,
        order_delivered_carrier_date - order_approved_at,
        order_delivered_customer_date - order_delivered_carrier_date
    ])) / 3600 AS hours
    FROM placed WHERE purchase_month IS NOT NULL
)
SELECT purchase_month, stage, count(*) FILTER (hours >= 0) AS order_count,
    count(*) FILTER (hours < 0) AS backward_count, avg(hours) FILTER (hours >= 0) AS mean_hours,
    median(hours) FILTER (hours >= 0) AS median_hours
FROM durations WHERE hours IS NOT NULL GROUP BY ALL
"""

_DELIVERABLE_ORDERS = """
expected AS (
    SELECT *, order_delivered_customer_date::DATE AS delivered_on
    FROM placed LEFT JOIN accounts USING (customer_id)
    WHERE purchase_date IS NOT NULL
        AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
)
"""

OPEN_ORDER_BACKLOG = f"""
WITH {DISTINCT_SOURCES}, {_DELIVERABLE_ORDERS},
open_days AS (
    SELECT customer_state, order_estimated_delivery_date::DATE AS due, unnest(generate_series(
        purchase_date,
        least(delivered_on - 1, (SELECT max(purchase_date) FROM expected)),
        INTERVAL 1 DAY
    ))::DATE AS backlog_date
    FROM expected
)
SELECT customer_state, backlog_date, count(*) AS open_orders,
    count(*) FILTER (due < backlog_date) AS overdue_orders
FROM open_days GROUP BY customer_state, backlog_date
"""

DELIVERY_SURVIVAL_CURVE = f"""
WITH {DISTINCT_SOURCES}, {_DELIVERABLE_ORDERS},
waits AS (
    SELECT customer_state AS state,
        coalesce(days, (SELECT max(purchase_date) FROM placed) - purchase_date) AS wait
    FROM expected
),
steps AS (
    SELECT customer_state, days,
        (SELECT count(*) FROM waits
            WHERE state IS NOT DISTINCT FROM customer_state AND wait >= days) AS at_risk,
        count(*) AS delivered
    FROM expected WHERE days >= 0 GROUP BY customer_state, days
)
SELECT *, product(1 - delivered / at_risk) OVER (PARTITION BY customer_state ORDER BY days)
    AS undelivered_share
FROM steps
"""

SELLER_SCORECARD = f"""
WITH {DISTINCT_SOURCES},
lines AS (SELECT * FROM sold JOIN placed USING (order_id) WHERE seller_id IS NOT NULL),
shipments AS (SELECT DISTINCT seller_id AS seller, order_id, delay FROM lines)
SELECT seller_id, count(*) AS item_count, sum(price_cents)::BIGINT AS price_cents,
    count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS missed_handovers,
    count(DISTINCT order_id) AS order_count,
    (SELECT avg((delay > 0)::INTEGER) FROM shipments WHERE seller = seller_id) AS late_share,
    (SELECT avg(review_score) FROM shipments JOIN scored USING (order_id) WHERE seller = seller_id)
        AS mean_score
FROM lines GROUP BY seller_id
"""

SELLER_TRAILING_LATE_RATE = f"""
WITH {DISTINCT_SOURCES},
lines AS (SELECT * FROM sold JOIN placed USING (order_id) WHERE seller_id IS NOT NULL),
deliveries AS (
    SELECT DISTINCT seller_id, order_id, order_delivered_customer_date AS time, delay
    FROM lines WHERE delay IS NOT NULL
)
SELECT l.order_id, order_item_id, l.seller_id, count(d.order_id) AS recent_deliveries,
    count(*) FILTER (d.delay > 0) AS recent_late,
    recent_late / nullif(recent_deliveries, 0) AS late_rate
FROM lines l LEFT JOIN deliveries d ON d.seller_id = l.seller_id
    AND time >= order_purchase_timestamp - INTERVAL 30 DAYS AND time < order_purchase_timestamp
WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

DELAY_VS_REVIEW_SCORE = f"""
WITH {DISTINCT_SOURCES}
SELECT delay AS delivery_delay_days, count(*) AS review_count,
    count(DISTINCT order_id) AS order_count, avg(review_score) AS mean_score,
    avg((review_score <= 2)::INTEGER) AS low_share
FROM scored JOIN placed USING (order_id) GROUP BY ALL
"""

_ORDER_CATEGORIES = """
order_categories AS (
    SELECT DISTINCT order_id, product_category_name FROM sold JOIN products USING (product_id)
)
"""

CATEGORY_REVIEW_AVERAGE = f"""
WITH {DISTINCT_SOURCES}, {_ORDER_CATEGORIES}
SELECT product_category_name, count(review_score) AS review_count, avg(review_score) AS mean_score,
    [count(*) FILTER (review_score = 1), count(*) FILTER (review_score = 2),
     count(*) FILTER (review_score = 3), count(*) FILTER (review_score = 4),
     count(*) FILTER (review_score = 5)] AS score_counts
FROM order_categories LEFT JOIN scored USING (order_id) GROUP BY product_category_name
"""

PRODUCT_RATING_AT_PURCHASE = f"""
WITH {DISTINCT_SOURCES},
ratings AS (
    SELECT product_id AS product, review_score, review_answer_timestamp AS time
    FROM scored JOIN (SELECT DISTINCT order_id, product_id FROM sold) USING (order_id)
)
SELECT order_id, order_item_id, product_id, count(time) AS prior_reviews,
    avg(review_score) AS prior_mean_score, max(time) AS last_review_at
FROM sold JOIN placed USING (order_id)
LEFT JOIN ratings ON product = product_id AND time < order_purchase_timestamp
WHERE product_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY ALL
"""

COMPLAINT_TERMS_BY_CATEGORY = rf"""
WITH {DISTINCT_SOURCES}, {_ORDER_CATEGORIES},
terms AS (
    SELECT order_id, review_score,
        unnest(list_distinct(regexp_split_to_array(lower(review_comment_message), '\PL+'))) AS term
    FROM scored
),
counted AS (
    SELECT product_category_name, term, count(*) AS review_count,
        count(*) FILTER (review_score <= 2) AS low_count, low_count / review_count AS low_share
    FROM terms JOIN order_categories USING (order_id) WHERE length(term) >= 3
    GROUP BY product_category_name, term HAVING low_count >= 3
)
SELECT product_category_name, row_number() OVER (
        PARTITION BY product_category_name ORDER BY low_share DESC, low_count DESC, term
    )::INTEGER AS term_rank,
    term, review_count, low_count, low_share
FROM counted QUALIFY term_rank <= 10
"""

_BUYER_ORDERS = """
bought AS (
    SELECT *, (SELECT coalesce(sum(cents), 0) FROM paid WHERE order_id = placed.order_id) AS cents
    FROM placed JOIN accounts USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL
)
"""

BUYER_RFM_SCORES = f"""
WITH {DISTINCT_SOURCES}, {_BUYER_ORDERS},
buyers AS (
    SELECT customer_unique_id,
        ((SELECT max(purchase_date) FROM bought) - max(purchase_date))::INTEGER AS recency_days,
        count(*) AS order_count, sum(cents)::BIGINT AS paid_cents, count(*) OVER () AS n
    FROM bought GROUP BY customer_unique_id
)
SELECT * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY paid_cents) - 1) // n)::INTEGER AS spend_score
FROM buyers
"""

BUYER_COHORT_RETENTION = f"""
WITH {DISTINCT_SOURCES}, {_BUYER_ORDERS},
cohorts AS (
    SELECT customer_unique_id, min(purchase_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(purchase_month)) AS cohort_size
    FROM bought GROUP BY customer_unique_id
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_month)::INTEGER AS months_since,
    cohort_size, count(DISTINCT customer_unique_id) AS active_buyers,
    active_buyers / cohort_size AS retention, sum(cents)::BIGINT AS paid_cents
FROM bought JOIN cohorts USING (customer_unique_id) GROUP BY 1, 2, 3
"""

REPEAT_PURCHASE_AFTER_DELAY = f"""
WITH {DISTINCT_SOURCES}, {_BUYER_ORDERS},
judged AS (
    SELECT customer_state,
        CASE WHEN delay IS NULL THEN 'unknown' WHEN delay > 0 THEN 'late' ELSE 'on_time' END
            AS outcome,
        (SELECT min(purchase_date) FROM bought WHERE customer_unique_id = o.customer_unique_id
            AND purchase_date > o.purchase_date) - purchase_date AS gap
    FROM bought o WHERE purchase_date <= (SELECT max(purchase_date) FROM bought) - 90
)
SELECT customer_state, outcome, count(*) AS order_count,
    count(*) FILTER (gap <= 90) AS repeat_count, avg(gap) FILTER (gap <= 90) AS mean_gap_days
FROM judged GROUP BY ALL
"""

_PRODUCT_PAIRS = """
baskets AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING together >= 2
)
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_PRODUCT_PAIRS},
counts AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY ALL)
SELECT pairs.*, together / a.n AS confidence_a, together / b.n AS confidence_b,
    together * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
WHERE product_a < product_b
"""

COPURCHASE_GROUPS = f"""
WITH RECURSIVE {_PRODUCT_PAIRS},
reached(origin, product_id) AS (
    SELECT DISTINCT product_id, product_id FROM baskets
    WHERE product_id NOT IN (SELECT product_b FROM pairs WHERE product_a < product_b)
    UNION
    SELECT origin, product_b
    FROM reached JOIN pairs ON product_a = product_id AND product_b > origin
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY product_id
"""
