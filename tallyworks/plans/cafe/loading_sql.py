"""DuckDB SQL reference queries for :mod:`.loading`."""

from tallyworks.plans.cafe.inputs_sql import WITH_LINES

LOAD_AUDIT = """
WITH distinct_rows AS (
    SELECT 'cafe_orders' AS table_name, copies, true AS loaded, [channel, payment_method, note] AS labels,
           customer_id NOT IN (SELECT customer_id FROM cafe_customers) AND customer_id IS NOT NULL
           OR store_id NOT IN (SELECT store_id FROM cafe_stores) AND store_id IS NOT NULL AS unmatched
    FROM (SELECT *, count(*) AS copies FROM cafe_orders GROUP BY ALL)
    UNION ALL
    SELECT 'cafe_order_details', copies,
           quantity IS NOT NULL AND unit_price IS NOT NULL AND order_id IN (SELECT order_id FROM cafe_orders),
           [category], product_id NOT IN (SELECT product_id FROM cafe_products) AND product_id IS NOT NULL
    FROM (SELECT *, count(*) AS copies FROM cafe_order_details GROUP BY ALL)
    UNION ALL SELECT 'cafe_customers', 1, true, [customer_name, tier, gender], false FROM cafe_customers
    UNION ALL SELECT 'cafe_products', 1, true, [product_name], false FROM cafe_products
    UNION ALL SELECT 'cafe_stores', 1, true, [store_name, city], false FROM cafe_stores
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS rows_read,
       coalesce(sum(copies - 1), 0)::BIGINT AS rows_repeated,
       count(*) FILTER (NOT loaded) AS rows_rejected, count(*) FILTER (loaded) AS rows_loaded,
       count(*) FILTER (loaded AND len([x FOR x IN labels IF x = '' OR x <> trim(x, ' ')]) > 0) AS rows_cleaned,
       count(*) FILTER (loaded AND unmatched) AS rows_unmatched
FROM unnest(['cafe_orders', 'cafe_order_details', 'cafe_customers', 'cafe_products', 'cafe_stores'])
     AS tables(table_name)
LEFT JOIN distinct_rows USING (table_name)
GROUP BY table_name
"""

SALES_FACT = f"""{WITH_LINES}
SELECT * EXCLUDE (ordered_at, loaded_at, city) FROM lines
"""

DAILY_STORE_SALES = f"""{WITH_LINES}
SELECT order_date, store_id, count(DISTINCT order_id) AS n_orders, sum(quantity)::BIGINT AS quantity,
       sum(sales) AS sales, max(loaded_at) AS last_loaded_at
FROM lines GROUP BY order_date, store_id
"""
