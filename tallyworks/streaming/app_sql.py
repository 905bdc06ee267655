"""DuckDB SQL equivalents of the output tables of :mod:`.app`."""

from tallyworks.plans.cafe.app_sql import STEPS_DONE

FUNNEL_PROGRESS = f"""
SELECT customer_id, {STEPS_DONE} AS steps_done, count(*) FILTER (event_name = 'Payment') > 0 AS is_buyer,
       min(event_ts) AS first_seen_at, max(event_ts) AS last_seen_at
FROM app_events WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

ABANDONED_CARTS = """
WITH carts AS (
    SELECT DISTINCT customer_id, event_ts AS added_at, event_ts + INTERVAL 30 MINUTE AS deadline
    FROM app_events WHERE event_name = 'AddToCart' AND customer_id IS NOT NULL
)
SELECT * FROM carts
WHERE deadline < (SELECT max(event_ts) FROM app_events)
  AND NOT EXISTS (
      FROM app_events e
      WHERE e.customer_id = carts.customer_id AND event_name = 'Checkout'
        AND event_ts BETWEEN added_at AND deadline
  )
"""
