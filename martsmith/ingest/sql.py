"""Reference DuckDB queries over the raw tables, used by the tests to verify the ingestion jobs."""

from martsmith.sources.schemas import MART_SOURCES

_DECLARED_COLUMNS = ", ".join(
    f"('{source.name}', {ordinal}, '{column.name}', '{column.dataType.simpleString()}')"
    for source in MART_SOURCES
    for ordinal, column in enumerate(source.schema, start=1)
)

# Parse CSV by splitting on every newline and comma, then rejoining splits inside quoted fields.
PARSED_FILES = rf"""
declared(source_name, number, name, type) AS (VALUES {_DECLARED_COLUMNS}),
lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n
    FROM (SELECT file_id, split(ltrim(content, chr(65279)), chr(10)) AS parts FROM landing_files)
),
line_ends AS (
    SELECT *, sum(len(split(line, '"')) - 1) OVER (PARTITION BY file_id ORDER BY n) % 2 = 0 AS ends
    FROM lines
),
records AS (
    SELECT file_id, position, rtrim(string_agg(line, chr(10) ORDER BY n), chr(13)) AS record
    FROM (
        SELECT *, count_if(ends) OVER (PARTITION BY file_id ORDER BY n) - ends::INT AS position
        FROM line_ends
    )
    GROUP BY file_id, position HAVING record <> ''
),
pieces AS (
    SELECT file_id, position, unnest(parts) AS piece, generate_subscripts(parts, 1) AS n
    FROM (SELECT file_id, position, split(record, ',') AS parts FROM records)
),
piece_ends AS (
    SELECT *, sum(len(split(piece, '"')) - 1)
        OVER (PARTITION BY file_id, position ORDER BY n) % 2 = 0 AS ends
    FROM pieces
),
written AS (
    SELECT file_id, position, slot, string_agg(piece, ',' ORDER BY n) AS text
    FROM (
        SELECT *,
            count_if(ends) OVER (PARTITION BY file_id, position ORDER BY n) - ends::INT AS slot
        FROM piece_ends
    )
    GROUP BY ALL
),
fields AS (
    SELECT file_id, position, slot,
        CASE WHEN text LIKE '"%' THEN replace(text[2:-2], '""', '"') ELSE text END AS text,
        count(*) OVER (PARTITION BY file_id, position) AS width,
        position = min(position) OVER (PARTITION BY file_id) AS is_header
    FROM written
),
headers AS (SELECT file_id, slot, width, lower(text) AS name FROM fields WHERE is_header),
cells AS (
    SELECT file_id, position, name, nullif(text, '') AS value,
        regexp_full_match(value, '-?\d+') AS is_whole,
        is_whole AND try_cast(value AS INTEGER) IS NOT NULL AS is_int,
        is_whole AND try_cast(value AS BIGINT) IS NOT NULL AS is_bigint,
        regexp_full_match(value, '-?\d+(\.\d+)?') AS is_double,
        try_strptime(value, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS time,
        coalesce(year(time) > 0 AND strftime(time, '%Y-%m-%d') = value, false) AS is_date,
        coalesce(year(time) > 0 AND strftime(time, '%Y-%m-%d %H:%M:%S') = value, false) AS is_time
    FROM fields JOIN headers USING (file_id, slot, width) WHERE NOT is_header
),
checked AS (
    SELECT file_id, source_name, file_name, arrived_at, position,
        map_from_entries(list((name, value))) AS cell,
        NOT bool_or(coalesce(number = 1 AND value IS NOT NULL, false)) AS lacks_id,
        coalesce(list(name) FILTER (value IS NOT NULL AND NOT CASE type
            WHEN 'int' THEN is_int
            WHEN 'double' THEN is_double
            WHEN 'timestamp_ntz' THEN is_date OR is_time
        END), []) AS bad_columns
    FROM cells JOIN landing_files USING (file_id) LEFT JOIN declared USING (source_name, name)
    GROUP BY file_id, source_name, file_name, arrived_at, position
),
sound AS (SELECT * FROM checked WHERE NOT lacks_id AND bad_columns = [])
"""

CSV_SOURCES_LOAD = f"""
WITH {PARSED_FILES}
SELECT file_id, f.source_name,
    count(*) FILTER (NOT lacks_id AND bad_columns = []) AS loaded,
    (SELECT greatest(count(*) - 1, 0) FROM records r WHERE r.file_id = f.file_id)
        - count(position) AS wrong_width,
    count(*) FILTER (lacks_id) AS missing_id,
    count(*) FILTER (NOT lacks_id AND bad_columns <> []) AS bad_value
FROM landing_files f LEFT JOIN checked USING (file_id)
GROUP BY file_id, f.source_name
"""

CSV_ORDERS_LOAD = f"""
WITH {PARSED_FILES}
SELECT file_id, cell['order_id'] AS order_id, cell['customer_id'] AS customer_id,
    cell['order_status'] AS order_status,
    cell['order_purchase_timestamp']::TIMESTAMP AS order_purchase_timestamp,
    cell['order_approved_at']::TIMESTAMP AS order_approved_at,
    cell['order_delivered_carrier_date']::TIMESTAMP AS order_delivered_carrier_date,
    cell['order_delivered_customer_date']::TIMESTAMP AS order_delivered_customer_date,
    cell['order_estimated_delivery_date']::TIMESTAMP AS order_estimated_delivery_date
FROM sound WHERE source_name = 'shop_orders'
"""

CSV_REVIEWS_LOAD = f"""
WITH {PARSED_FILES}
SELECT file_id, cell['review_id'] AS review_id, cell['order_id'] AS order_id,
    cell['review_score']::INTEGER AS review_score,
    cell['review_comment_title'] AS review_comment_title,
    cell['review_comment_message'] AS review_comment_message,
    cell['review_creation_date']::TIMESTAMP AS review_creation_date,
    cell['review_answer_timestamp']::TIMESTAMP AS review_answer_timestamp
FROM sound WHERE source_name = 'order_reviews'
"""

CSV_SCHEMA_INFERENCE = f"""
WITH {PARSED_FILES}
SELECT file_id, name AS column_name, source_name, count(value) AS value_count,
    CASE WHEN bool_and(is_int) THEN 'int' WHEN bool_and(is_bigint) THEN 'bigint'
        WHEN bool_and(is_double) THEN 'double' WHEN bool_and(is_date) THEN 'date'
        WHEN bool_and(is_date OR is_time) THEN 'timestamp' ELSE 'string' END AS inferred_type,
    inferred_type IN ('int', 'bigint') AND bool_or(regexp_matches(value, '^0[0-9]')) AS loses_zeros
FROM headers JOIN landing_files USING (file_id)
LEFT JOIN (SELECT * FROM cells WHERE value IS NOT NULL) USING (file_id, name)
GROUP BY file_id, name, source_name
"""

CSV_HEADER_DRIFT = f"""
WITH {PARSED_FILES},
compared AS (
    SELECT file_id, source_name,
        (SELECT coalesce(list(name ORDER BY slot), []) FROM headers WHERE file_id = f.file_id)
            AS found,
        (SELECT list(name ORDER BY number) FROM declared WHERE source_name = f.source_name)
            AS expected
    FROM landing_files f
)
SELECT file_id, source_name,
    [name FOR name IN expected IF name NOT IN found] AS missing_columns,
    [name FOR name IN found IF name NOT IN expected] AS extra_columns,
    [name FOR name IN found IF name IN expected] <> [name FOR name IN expected IF name IN found]
        AS reordered
FROM compared WHERE found <> expected
"""

STRICT_DATE_PARSING = f"""
WITH {PARSED_FILES},
tried AS (
    SELECT column_name, pattern, c.position, value, time::DATE AS day,
        CASE pattern WHEN 'yyyy-MM-dd' THEN is_date ELSE is_time END AS fits
    FROM (VALUES ('order_purchase_timestamp'), ('order_delivered_customer_date'),
        ('order_estimated_delivery_date')) times(column_name)
    JOIN (VALUES ('yyyy-MM-dd'), ('yyyy-MM-dd HH:mm:ss')) patterns(pattern) ON true
    LEFT JOIN checked c ON source_name = 'shop_orders'
    LEFT JOIN cells ON (cells.file_id, cells.position, name) = (c.file_id, c.position, column_name)
)
SELECT column_name, pattern, count(*) FILTER (fits) AS parsed,
    count(value) FILTER (NOT fits) AS refused, count(position) - count(value) AS missing,
    min(day) FILTER (fits) AS first_date, max(day) FILTER (fits) AS last_date
FROM tried GROUP BY ALL
"""

DELIVERY_JOB_FROM_FILES = f"""
WITH {PARSED_FILES},
kept_orders AS (
    SELECT cell['order_id'] AS order_id, cell['customer_id'] AS customer_id,
        cell['order_purchase_timestamp']::DATE AS purchased,
        cell['order_delivered_customer_date']::DATE AS delivered,
        cell['order_estimated_delivery_date']::DATE AS estimated
    FROM checked
    WHERE source_name = 'shop_orders' AND NOT lacks_id AND NOT list_has_any(bad_columns, [
        'order_purchase_timestamp', 'order_delivered_customer_date', 'order_estimated_delivery_date'
    ])
    QUALIFY row_number()
        OVER (PARTITION BY order_id ORDER BY arrived_at DESC, file_id DESC, position DESC) = 1
),
kept_items AS (
    SELECT cell['order_id'] AS order_id, cell['order_item_id']::INTEGER AS order_item_id,
        cell['product_id'] AS product_id, cell['seller_id'] AS seller_id
    FROM checked
    WHERE source_name = 'order_items' AND NOT lacks_id AND cell['order_item_id'] IS NOT NULL
        AND 'order_item_id' NOT IN bad_columns
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_item_id ORDER BY arrived_at DESC, file_id DESC, position DESC
    ) = 1
)
SELECT order_id, order_item_id, customer_id, product_id, seller_id,
    (delivered - purchased)::INTEGER AS delivery_time_days,
    (delivered - estimated)::INTEGER AS delivery_delay_days
FROM kept_items JOIN kept_orders USING (order_id)
"""

LANDING_FILE_ARRIVALS = """
WITH numbered AS (
    SELECT *, arrived_at::DATE AS arrival_date, max(arrived_at::DATE) OVER () AS today,
        row_number() OVER (PARTITION BY source_name, file_name, content ORDER BY arrived_at) AS n
    FROM landing_files
),
calendar AS (
    SELECT source_name,
        unnest(generate_series(min(arrival_date), max(today), INTERVAL 1 DAY))::DATE AS arrival_date
    FROM numbered GROUP BY source_name
)
SELECT source_name, arrival_date, count(file_id) AS file_count,
    count(*) FILTER (n > 1) AS resent_files, count(*) FILTER (content = '') AS empty_files,
    coalesce(sum(strlen(content)), 0)::BIGINT AS content_bytes
FROM calendar LEFT JOIN numbered USING (source_name, arrival_date) GROUP BY ALL
"""
