"""Full-rebuild reference queries in DuckDB SQL, used by tests to verify the incremental jobs."""

from martsmith.ingest.sql import PARSED_FILES
from martsmith.marts.sql import DELIVERY_TABLE, PAYMENT_USAGE, SALES_TABLE
from martsmith.sources.schemas import PRODUCTS

CURRENT_ORDERS = """
winners AS (
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
current_orders AS (
    SELECT *, NULL::BIGINT AS last_update_id FROM shop_orders ANTI JOIN winners USING (order_id)
    UNION ALL
    SELECT * EXCLUDE (update_id, change_kind, changed_at, received_at), update_id
    FROM winners WHERE change_kind <> 'delete'
)
"""

ORDERS_UPSERT = f"WITH {CURRENT_ORDERS} SELECT DISTINCT * FROM current_orders"


def _rewrite_for_current_orders(mart_sql: str) -> str:
    return mart_sql.replace("shop_orders", "current_orders")


DELIVERY_MART_INCREMENTAL = (
    f"WITH {CURRENT_ORDERS} {_rewrite_for_current_orders(DELIVERY_TABLE)}"
)

SALES_MART_MONTH_REFRESH = f"""
WITH {CURRENT_ORDERS},
touched AS (
    SELECT order_purchase_timestamp AS bought FROM shop_orders SEMI JOIN winners USING (order_id)
    UNION SELECT order_purchase_timestamp FROM current_orders WHERE last_update_id IS NOT NULL
),
months AS (
    SELECT date_trunc('month', date)::DATE AS sales_month, count(*) AS row_count,
        count(product_category) AS categorised_rows,
        sum(coalesce(round(revenue * 100), 0)::BIGINT)::BIGINT AS revenue_cents
    FROM ({_rewrite_for_current_orders(SALES_TABLE)}) GROUP BY ALL
)
SELECT *, EXISTS (
    FROM touched WHERE date_trunc('month', bought)::DATE IS NOT DISTINCT FROM sales_month
) AS rewritten
FROM months
"""

PAYMENT_USAGE_INCREMENTAL = f"""
WITH {CURRENT_ORDERS}
SELECT customer_state, payment_type, max(uses_before) AS uses_before,
    max(uses_after) AS uses_after, bool_or(is_top) AS is_top
FROM (
    SELECT customer_state, payment_type, uses AS uses_before, 0 AS uses_after, false AS is_top
    FROM ({PAYMENT_USAGE})
    UNION ALL
    SELECT customer_state, payment_type, 0, uses, type_rank = 1
    FROM ({_rewrite_for_current_orders(PAYMENT_USAGE)})
)
GROUP BY ALL
"""

_MERGED_PRODUCT_COLUMNS = ", ".join(
    f"""CASE WHEN map_contains(cell, '{column.name}')
        THEN cell['{column.name}']::{column.dataType.simpleString()}
        ELSE {column.name} END AS {column.name}"""
    for column in PRODUCTS.schema.fields[1:]
)

PRODUCTS_UPSERT_FROM_FILES = f"""
WITH {PARSED_FILES},
winners AS (
    SELECT cell['product_id'] AS product_id, cell, file_id FROM sound WHERE source_name = 'products'
    QUALIFY row_number()
        OVER (PARTITION BY product_id ORDER BY arrived_at DESC, file_id DESC, position DESC) = 1
)
SELECT product_id, {_MERGED_PRODUCT_COLUMNS}, file_id AS source_file_id
FROM products FULL JOIN winners USING (product_id)
"""

ORDER_STATUS_HISTORY = """
WITH changes AS (
    SELECT DISTINCT *, CASE change_kind WHEN 'delete' THEN 'deleted' ELSE order_status END AS status
    FROM order_updates
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS n,
        row_number() OVER (PARTITION BY order_id, status ORDER BY changed_at, update_id)
            AS in_status
    FROM changes
),
runs AS (
    SELECT order_id, status, min(n) AS start, min(changed_at) AS valid_from, count(*) AS updates
    FROM numbered GROUP BY order_id, status, n - in_status
)
SELECT order_id, (row_number() OVER in_time)::INTEGER AS version, status, valid_from,
    lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current,
    updates AS update_count
FROM runs WINDOW in_time AS (PARTITION BY order_id ORDER BY start)
"""

ORDER_STATUS_TRANSITIONS = f"""
SELECT status AS from_status, to_status, count(*) AS transition_count,
    avg(epoch(valid_to - valid_from) / 3600) AS mean_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY status) AS share
FROM (
    SELECT *, lead(status) OVER (PARTITION BY order_id ORDER BY version) AS to_status
    FROM ({ORDER_STATUS_HISTORY})
)
WHERE NOT is_current GROUP BY status, to_status
"""


def _build_impact_query(name: str, mart_sql: str) -> str:
    before, after = (
        mart_sql.replace("shop_orders", table) for table in ("old_rows", "new_rows")
    )
    return f"""
    SELECT '{name}' AS mart,
        (SELECT count(*) FROM (({after}) EXCEPT ALL ({before}))) AS rows_added,
        (SELECT count(*) FROM (({before}) EXCEPT ALL ({after}))) AS rows_removed,
        (SELECT count(*) FROM (({before}) INTERSECT ALL ({after}))) AS rows_kept
    """


ORDER_CHANGE_IMPACT = f"""
WITH {CURRENT_ORDERS},
old_rows AS (SELECT * FROM shop_orders SEMI JOIN winners USING (order_id)),
new_rows AS (SELECT * FROM current_orders WHERE last_update_id IS NOT NULL)
{_build_impact_query("delivery", DELIVERY_TABLE)} UNION ALL {_build_impact_query("sales", SALES_TABLE)}
"""
