"""DuckDB reference queries for :mod:`.baskets`."""

from tallyworks.plans.cafe.inputs_sql import WITH_LINES

PRODUCT_PAIRS = f"""{WITH_LINES},
bought AS (SELECT order_id, product_id FROM lines WHERE product_id IS NOT NULL GROUP BY ALL HAVING sum(quantity) > 0),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding, count(DISTINCT order_id) OVER () AS baskets
    FROM bought
)
SELECT a.product_id, b.product_id AS partner_id, count(*) AS n_together, count(*) / a.baskets AS support,
       count(*) / a.holding AS confidence, count(*) / a.holding / (b.holding / a.baskets) AS lift,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS partner_rank
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding, a.baskets
"""

ORDER_INDICATORS = """
WITH cells AS (
    SELECT DISTINCT order_id, unnest([1, 2, 3, 4]) AS place,
           unnest(['customer_id', 'store_id', 'channel', 'payment_method']) AS name,
           unnest([customer_id::VARCHAR, store_id::VARCHAR, nullif(trim(channel, ' '), ''),
                   nullif(trim(payment_method, ' '), '')]) AS level
    FROM cafe_orders
),
levels AS (
    SELECT DISTINCT place, level FROM cells WHERE level IS NOT NULL QUALIFY level > min(level) OVER (PARTITION BY place)
),
numbered AS (SELECT *, (row_number() OVER (ORDER BY place, level) - 1)::INT AS slot FROM levels)
SELECT order_id, coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS positions,
       coalesce(list(name || '_' || level ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_names
FROM cells LEFT JOIN numbered USING (place, level) GROUP BY order_id
"""
