"""DuckDB SQL reference queries for :mod:`.sales`."""

from tallyworks.plans.cafe.inputs_sql import WITH_LINES

_KPIS = """count(DISTINCT store_id) AS n_stores, count(DISTINCT order_id) AS n_orders,
           sum(quantity)::BIGINT AS quantity, sum(sales) AS sales, sum(profit) AS profit"""

_MARGIN = "sum(profit) / nullif(sum(sales) FILTER (cost IS NOT NULL), 0) AS margin"

OVERVIEW_PANELS = f"""{WITH_LINES},
panels AS (
    SELECT 'total' AS panel, 'all' AS member, {_KPIS} FROM lines
    UNION ALL SELECT 'month', strftime(ordered_at, '%Y-%m'), {_KPIS} FROM lines GROUP BY 2
    UNION ALL SELECT 'channel', channel, {_KPIS} FROM lines GROUP BY 2
    UNION ALL SELECT 'product', product_id::VARCHAR, {_KPIS} FROM lines GROUP BY 2
)
SELECT *, 100 * sales / nullif((SELECT sum(sales) FROM lines), 0) AS sales_pct FROM panels
"""

CITY_KPIS = f"""{WITH_LINES}
SELECT city, {_KPIS} FROM lines GROUP BY city
"""

PRODUCT_PERFORMANCE = f"""{WITH_LINES}
SELECT product_id, product_name, sum(quantity)::BIGINT AS quantity, sum(sales) AS sales,
       sum(profit) AS profit, {_MARGIN}
FROM lines GROUP BY product_id, product_name
"""

PAYMENT_METHOD_SHARES = f"""{WITH_LINES}
SELECT payment_method, sum(sales) AS sales,
       100 * sum(sales) / nullif((SELECT sum(sales) FROM lines), 0) AS sales_pct
FROM lines GROUP BY payment_method
"""

MONTHLY_CHANGE = f"""{WITH_LINES},
series AS (
    SELECT false AS is_total, store_id, date_trunc('month', order_date)::DATE AS month_start, quantity, sales
    FROM lines
    UNION ALL SELECT true, NULL, date_trunc('month', order_date)::DATE, quantity, sales FROM lines
),
calendar AS (
    SELECT is_total, store_id,
           unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM series))
    FROM (SELECT DISTINCT is_total, store_id FROM series)
),
months AS (
    SELECT is_total, store_id, month_start::DATE AS month_start, sum(quantity)::BIGINT AS quantity,
           sum(sales) AS sales
    FROM (FROM series UNION ALL SELECT *, 0, 0 FROM calendar) GROUP BY ALL
)
SELECT *, sales - lag(sales) OVER in_order AS sales_change,
       100 * (sales - lag(sales) OVER in_order) / nullif(lag(sales) OVER in_order, 0) AS change_pct
FROM months WINDOW in_order AS (PARTITION BY is_total, store_id ORDER BY month_start)
"""

DECOMPOSITION_TREE = f"""{WITH_LINES},
nodes AS (
    SELECT depth, labels[:depth] AS path, sum(sales) AS sales
    FROM (SELECT [store_name, gender, payment_method, category, product_name] AS labels,
                 unnest(range(6)) AS depth, sales FROM lines)
    GROUP BY ALL
)
SELECT node.depth::INT AS depth, node.path[1] AS store_name, node.path[2] AS gender,
       node.path[3] AS payment_method, node.path[4] AS category, node.path[5] AS product_name, node.sales,
       100 * node.sales / nullif(parent.sales, 0) AS parent_pct
FROM nodes node
LEFT JOIN nodes parent ON parent.depth = node.depth - 1 AND parent.path = node.path[:node.depth - 1]
"""

CHANNEL_CATEGORY_CROSSTAB = f"""{WITH_LINES}
SELECT grouping(category) = 1 AS is_total, category,
       coalesce(sum(sales) FILTER (channel = 'Delivery'), 0) AS delivery,
       coalesce(sum(sales) FILTER (channel = 'In-store'), 0) AS in_store,
       coalesce(sum(sales) FILTER (channel = 'Take-away'), 0) AS take_away,
       coalesce(sum(sales), 0) - delivery - in_store - take_away AS other_channel,
       coalesce(sum(sales), 0) AS all_channels
FROM lines GROUP BY ROLLUP (category)
"""

DELIVERED_TEA_GAUGES = f"""{WITH_LINES},
marked AS (SELECT *, category = 'Tea' AND channel = 'Delivery' AS selected FROM lines),
gauges(measure, part, whole) AS (
    SELECT 'orders', count(DISTINCT order_id) FILTER (selected), count(DISTINCT order_id) FROM marked
    UNION ALL SELECT 'quantity', (sum(quantity) FILTER (selected))::BIGINT, sum(quantity)::BIGINT FROM marked
    UNION ALL SELECT 'sales', sum(sales) FILTER (selected), sum(sales) FROM marked
    UNION ALL SELECT 'profit', sum(profit) FILTER (selected), sum(profit) FROM marked
)
SELECT measure, coalesce(part, 0) AS selected_value, coalesce(whole, 0) AS total_value,
       100 * selected_value / nullif(total_value, 0) AS selected_pct
FROM gauges
"""

AUTUMN_TOP_TIER_SLICE = f"""{WITH_LINES}
SELECT store_id, payment_method, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT customer_id) AS n_customers, sum(quantity)::BIGINT AS quantity, sum(sales) AS sales,
       sum(profit) AS profit
FROM lines
WHERE order_date BETWEEN '2025-08-01' AND '2025-10-31' AND channel IN ('Delivery', 'Take-away')
  AND tier IN ('Gold', 'Platinum')
GROUP BY store_id, payment_method
"""

TOP_CATEGORIES = f"""{WITH_LINES},
categories AS (SELECT category, sum(sales) AS sales, {_MARGIN} FROM lines WHERE category IS NOT NULL GROUP BY 1)
(SELECT 'sales' AS ranked_by, * FROM categories ORDER BY sales DESC, category LIMIT 1)
UNION ALL
(SELECT 'margin', * FROM categories WHERE margin IS NOT NULL ORDER BY margin DESC, category LIMIT 1)
"""

STORE_CHANNEL_SHARES = f"""{WITH_LINES},
cells AS (
    SELECT store_id, channel, store_name, count(DISTINCT order_id) AS n_orders, sum(sales) AS sales
    FROM lines GROUP BY ALL
)
SELECT *, 100 * sales / nullif(sum(sales) OVER (PARTITION BY store_id), 0) AS store_pct,
       100 * sum(sales) OVER (PARTITION BY channel) / nullif(sum(sales) OVER (), 0) AS chain_pct
FROM cells
"""

SELECTED_PANELS = f"""{WITH_LINES},
selected AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM lines
    WHERE order_date BETWEEN '2025-01-01' AND '2025-11-30' AND channel IN ('In-store', 'Take-away')
      AND store_name IS NOT NULL
),
panels AS (
    SELECT 'total' AS panel, {_KPIS} FROM selected
    UNION ALL BY NAME SELECT 'month' AS panel, month_start, {_KPIS} FROM selected GROUP BY ALL
    UNION ALL BY NAME SELECT 'channel' AS panel, channel, {_KPIS} FROM selected GROUP BY ALL
    UNION ALL BY NAME SELECT 'product' AS panel, product_id, {_KPIS} FROM selected GROUP BY ALL
    UNION ALL BY NAME SELECT 'crosstab' AS panel, channel, category, {_KPIS} FROM selected GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'tree' || depth AS panel, store_name, IF(depth > 1, gender, NULL) AS gender,
           IF(depth > 2, payment_method, NULL) AS payment_method, IF(depth > 3, category, NULL) AS category,
           IF(depth > 4, product_name, NULL) AS product_name, {_KPIS}
    FROM (SELECT *, unnest(range(1, 6)) AS depth FROM selected) GROUP BY ALL
)
SELECT panel, month_start, channel, product_id, store_name, gender, payment_method, category, product_name, n_stores,
       n_orders, quantity, sales, profit, 100 * sales / nullif((SELECT sum(sales) FROM selected), 0) AS sales_pct
FROM panels
"""
