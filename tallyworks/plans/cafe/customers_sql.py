"""DuckDB reference queries for the exact results of :mod:`.customers`."""

from tallyworks.plans.cafe.inputs_sql import WITH_LINES

_SEGMENT = """CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 3 THEN 'vip'
                   WHEN r_score >= 4 AND f_score <= 3 AND m_score <= 3 THEN 'potential'
                   WHEN r_score <= 2 AND f_score >= 3 THEN 'hibernating'
                   WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'at_risk'
                   ELSE 'other' END AS segment"""

_SEGMENTS_TEMPLATE = f"""
    SELECT *, {_SEGMENT}
    FROM (
        SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
               (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
               (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
        FROM (
            SELECT customer_id,
                   ((SELECT max(order_date) FROM {{lines}}) + 1 - max(order_date))::INT AS recency_days,
                   count(DISTINCT order_id) AS frequency, sum(sales) AS monetary
            FROM {{lines}} WHERE customer_id IS NOT NULL GROUP BY customer_id
        )
    )"""

WITH_SEGMENTS = f"""{WITH_LINES},
segments AS ({_SEGMENTS_TEMPLATE.format(lines="lines")})"""

CUSTOMER_SEGMENTS = f"""{WITH_SEGMENTS}
SELECT * FROM segments
"""

SEGMENT_SUMMARY = f"""{WITH_SEGMENTS}
SELECT segment, count(*) AS n_customers, 100 * count(*) / (SELECT count(*) FROM segments) AS customer_pct,
       sum(monetary) AS sales, 100 * sales / nullif((SELECT sum(monetary) FROM segments), 0) AS sales_pct,
       avg(recency_days) AS mean_recency_days, avg(frequency) AS mean_frequency
FROM segments GROUP BY segment
"""

SEGMENT_MIGRATION = f"""{WITH_SEGMENTS},
earlier_lines AS (SELECT * FROM lines WHERE ordered_at < '2025-08-01'),
earlier AS ({_SEGMENTS_TEMPLATE.format(lines="earlier_lines")})
SELECT coalesce(earlier.segment, 'new') AS from_segment, later.segment AS to_segment, count(*) AS n_customers,
       sum(later.monetary - coalesce(earlier.monetary, 0)) AS sales_since
FROM segments later LEFT JOIN earlier USING (customer_id) GROUP BY 1, 2
"""

SEGMENT_CATEGORY_MIX = f"""{WITH_SEGMENTS},
cells AS (
    SELECT segment, category, count(DISTINCT customer_id) AS n_customers, sum(quantity)::BIGINT AS quantity,
           sum(sales) AS sales
    FROM lines JOIN segments USING (customer_id) GROUP BY segment, category
)
SELECT *, 100 * sales / nullif(sum(sales) OVER (PARTITION BY segment), 0) AS segment_pct FROM cells
"""

UPSELL_CANDIDATES = f"""{WITH_SEGMENTS},
payers AS (
    SELECT customer_id, max(event_ts) AS last_payment_at FROM app_events WHERE event_name = 'Payment' GROUP BY 1
)
SELECT customer_id, nullif(trim(customer_name, ' '), '') AS customer_name, segment, monetary, last_payment_at,
       row_number() OVER (ORDER BY monetary DESC, customer_id) AS priority_no
FROM cafe_customers JOIN segments USING (customer_id) JOIN payers USING (customer_id)
WHERE trim(tier, ' ') = 'Silver' AND app_joined_on IS NOT NULL AND segment IN ('vip', 'potential')
"""

SEGMENT_HISTORY = f"""{WITH_LINES},
periods AS (
    SELECT DISTINCT (date_trunc('month', order_date) - INTERVAL 5 MONTH)::DATE AS period_start,
           last_day(order_date) AS period_end
    FROM lines
),
metrics AS (
    SELECT period_start, period_end, customer_id, (period_end + 1 - max(order_date))::INT AS recency_days,
           count(DISTINCT order_id) AS frequency, sum(sales) AS monetary, count(*) OVER (PARTITION BY period_end) AS n
    FROM lines JOIN periods ON order_date BETWEEN period_start AND period_end
    WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, {_SEGMENT}
FROM (
    SELECT * EXCLUDE (n),
           (1 + 5 * (rank() OVER (PARTITION BY period_end ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
           (1 + 5 * (rank() OVER (PARTITION BY period_end ORDER BY frequency) - 1) // n)::INT AS f_score,
           (1 + 5 * (rank() OVER (PARTITION BY period_end ORDER BY monetary) - 1) // n)::INT AS m_score
    FROM metrics
)
"""

COHORT_RETENTION = f"""{WITH_LINES},
purchases AS (
    SELECT *, date_trunc('month', order_date)::DATE AS bought_in,
           min(bought_in) OVER (PARTITION BY customer_id) AS cohort_month,
           date_diff('month', cohort_month, bought_in) AS months_since
    FROM lines WHERE customer_id IS NOT NULL
),
calendar AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(range(date_diff('month', cohort_month, (SELECT max(bought_in) FROM purchases)) + 1)) AS months_since
    FROM purchases GROUP BY cohort_month
)
SELECT cohort_month, months_since::INT AS months_since, cohort_size, count(DISTINCT customer_id) AS n_active,
       count(DISTINCT order_id) AS n_orders, coalesce(sum(sales), 0) AS sales,
       100 * n_active / cohort_size AS retention_pct
FROM calendar LEFT JOIN purchases USING (cohort_month, months_since) GROUP BY 1, 2, 3
"""
