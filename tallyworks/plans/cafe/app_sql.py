"""DuckDB reference queries for the exact results of :mod:`.app`."""

from tallyworks.plans.cafe.customers_sql import WITH_SEGMENTS

_STEPS = "['Login', 'ViewProduct', 'AddToCart', 'Checkout', 'Payment']"

# Aggregate expression: the length of the longest prefix of funnel steps present in a user's events.
STEPS_DONE = f"len([k FOR k IN range(1, 6) IF list_has_all(list(DISTINCT event_name), {_STEPS}[:k])])::INT"

# Funnel CTEs. They require a ``users`` CTE with ``steps_done`` and one row per user and ``part`` value.
_FUNNEL = f"""
reached AS (
    SELECT part, step_no::INT AS step_no, {_STEPS}[step_no] AS step_name,
           count(*) FILTER (steps_done >= step_no) AS n_users
    FROM (SELECT *, unnest(range(1, 6)) AS step_no FROM users) GROUP BY ALL
),
funnel AS (
    SELECT *, 100 * n_users / nullif(first(n_users) OVER in_order, 0) AS reach_pct,
           100 * (1 - n_users / nullif(lag(n_users) OVER in_order, 0)) AS dropoff_pct
    FROM reached WINDOW in_order AS (PARTITION BY part ORDER BY step_no)
)"""

_DROPOFF_RANK = """IF(dropoff_pct IS NULL, NULL,
    row_number() OVER (PARTITION BY part ORDER BY dropoff_pct DESC NULLS LAST, step_no))::INT AS dropoff_rank"""

_APP_USERS = f"""
app_users AS (
    SELECT customer_id, nullif(trim(tier, ' '), '') AS tier, {STEPS_DONE} AS steps_done,
           count(event_id) > 0 AS is_active, count(*) FILTER (event_name = 'Payment') > 0 AS is_buyer
    FROM cafe_customers LEFT JOIN app_events USING (customer_id)
    WHERE app_joined_on IS NOT NULL GROUP BY 1, 2
)"""

APP_DASHBOARD = f"""
WITH {_APP_USERS},
users AS (SELECT 0 AS part, steps_done FROM app_users UNION ALL SELECT 0, 0), {_FUNNEL},
kpis AS (
    SELECT 0 AS part, count(*) AS app_users, count(*) FILTER (is_active) AS active_users,
           count(*) FILTER (is_buyer) AS buyers, 100 * buyers / nullif(active_users, 0) AS conversion_pct
    FROM app_users
)
SELECT funnel.* EXCLUDE (part), {_DROPOFF_RANK}, kpis.* EXCLUDE (part) FROM funnel JOIN kpis USING (part)
"""

BUYERS_BY_TIER = f"""
WITH {_APP_USERS},
tiers AS (SELECT tier, count(*) AS app_users, count(*) FILTER (is_buyer) AS buyers FROM app_users GROUP BY 1)
SELECT *, 100 * buyers / nullif(sum(buyers) OVER (), 0) AS buyer_share_pct,
       100 * buyers / app_users AS buying_pct
FROM tiers
"""

ORDERED_FUNNEL = f"""
WITH RECURSIVE journey AS (
    SELECT customer_id, 1 AS step, min(event_ts) AS reached_at
    FROM app_events WHERE event_name = 'Login' AND customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL
    SELECT customer_id, step + 1, min(event_ts)
    FROM journey JOIN app_events USING (customer_id)
    WHERE event_name = {_STEPS}[step + 1] AND event_ts > reached_at GROUP BY customer_id, step
),
users AS (SELECT 0 AS part, max(step) AS steps_done FROM journey GROUP BY customer_id UNION ALL SELECT 0, 0),
{_FUNNEL}
SELECT * EXCLUDE (part) FROM funnel
"""

DAILY_FUNNEL = f"""
WITH users AS (
    SELECT event_ts::DATE AS part, {STEPS_DONE} AS steps_done
    FROM app_events WHERE customer_id IS NOT NULL GROUP BY part, customer_id
), {_FUNNEL}
SELECT part AS event_date, * EXCLUDE (part) FROM funnel
"""

PLATFORM_FUNNEL = f"""
WITH users AS (
    SELECT platform AS part, {STEPS_DONE} AS steps_done
    FROM app_events WHERE customer_id IS NOT NULL GROUP BY part, customer_id
), {_FUNNEL}
SELECT part AS platform, * EXCLUDE (part), {_DROPOFF_RANK} FROM funnel
"""

FUNNEL_BY_TIER_AND_SEGMENT = f"""{WITH_SEGMENTS}, {_APP_USERS},
users AS (
    SELECT [tier, coalesce(segment, 'no_orders')] AS part, steps_done
    FROM app_users LEFT JOIN segments USING (customer_id)
), {_FUNNEL}
SELECT part[1] AS tier, part[2] AS segment, * EXCLUDE (part) FROM funnel
"""

VISITS = f"""
WITH events AS (
    SELECT *, row_number() OVER in_order AS place,
           coalesce(event_ts > lag(event_ts) OVER in_order + INTERVAL 30 MINUTE, true) AS is_start
    FROM (SELECT DISTINCT event_id, customer_id, event_name, event_ts FROM app_events WHERE customer_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY event_ts, event_id, event_name NULLS FIRST)
)
SELECT customer_id, visit_no, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS n_events,
       last(event_name ORDER BY place) AS exit_event, {STEPS_DONE} AS steps_done,
       count(*) FILTER (event_name = 'Payment') > 0 AS has_payment
FROM (SELECT *, (sum(is_start::INT) OVER (PARTITION BY customer_id ORDER BY place))::BIGINT AS visit_no FROM events)
GROUP BY customer_id, visit_no
"""
