"""DuckDB SQL reference queries for the exact (non-approximate) results of :mod:`.profile`."""

from tallyworks.plans.cafe.inputs_sql import WITH_LINES

_WITH_ORDERS = f"""{WITH_LINES},
totals AS (
    SELECT order_id, store_id, ordered_at, channel, sum(quantity)::BIGINT AS quantity, sum(sales) AS sales
    FROM lines GROUP BY ALL
)"""

ORDER_SIZE_SUMMARY = f"""{_WITH_ORDERS}
SELECT column_name, count(*) AS n_filled, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS max_value
FROM (SELECT 'quantity' AS column_name, quantity::DOUBLE AS v FROM totals UNION ALL SELECT 'sales', sales FROM totals)
GROUP BY column_name
"""

UNUSUAL_ORDERS = f"""{_WITH_ORDERS}
SELECT * EXCLUDE (q) FROM (SELECT *, quantile_cont(sales::DOUBLE, [0.25, 0.75]) OVER () AS q FROM totals)
WHERE sales NOT BETWEEN q[1] - 3 * (q[2] - q[1]) AND q[2] + 3 * (q[2] - q[1])
"""
