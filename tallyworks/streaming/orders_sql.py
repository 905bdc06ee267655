"""DuckDB SQL equivalents of the output tables of :mod:`.orders`."""

from tallyworks.plans.cafe.inputs_sql import WITH_LINES

HOURLY_CHANNEL_SALES = f"""{WITH_LINES}
SELECT date_trunc('hour', ordered_at) AS window_start, channel, count(DISTINCT order_id) AS n_orders,
       sum(quantity)::BIGINT AS quantity, sum(sales) AS sales
FROM lines GROUP BY 1, 2
"""

CUSTOMER_METRICS = f"""{WITH_LINES}
SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS frequency,
       sum(sales) AS monetary
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

DAILY_WINDOW_SALES = f"""{WITH_LINES}
SELECT order_date::TIMESTAMP AS window_start, store_id, count(DISTINCT order_id) AS n_orders,
       sum(quantity)::BIGINT AS quantity, sum(sales) AS sales
FROM lines GROUP BY 1, 2
"""

CLOSED_DAYS_AND_AMENDMENTS = f"""{WITH_LINES},
timed AS (SELECT *, order_date + INTERVAL 26 HOURS AS closing FROM lines)
SELECT order_date, store_id, IF(loaded_at >= closing, loaded_at::DATE, order_date) AS booked_on,
       CASE WHEN loaded_at >= closing THEN 'amendment'
            WHEN (SELECT max(loaded_at) FROM cafe_orders) >= closing THEN 'closed' ELSE 'open' END AS status,
       count(DISTINCT order_id) AS n_orders, sum(quantity)::BIGINT AS quantity, sum(sales) AS sales
FROM timed GROUP BY 1, 2, 3, 4
"""
