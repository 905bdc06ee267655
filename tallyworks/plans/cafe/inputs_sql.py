"""Shared DuckDB SQL for the cafe reference queries."""

# Defines the ``lines`` CTE: valid, deduplicated order lines with all their dimension attributes.
WITH_LINES = """
WITH lines AS (
    SELECT detail_id, order_id, ordered_at, loaded_at, ordered_at::DATE AS order_date, o.customer_id,
           nullif(trim(tier, ' '), '') AS tier, nullif(trim(gender, ' '), '') AS gender, o.store_id,
           nullif(trim(store_name, ' '), '') AS store_name, nullif(trim(city, ' '), '') AS city,
           nullif(trim(channel, ' '), '') AS channel, nullif(trim(payment_method, ' '), '') AS payment_method,
           d.product_id, nullif(trim(product_name, ' '), '') AS product_name,
           nullif(trim(category, ' '), '') AS category, quantity,
           quantity * unit_price::DECIMAL(24,2) AS sales, quantity * unit_cost::DECIMAL(24,2) AS cost,
           sales - cost AS profit
    FROM (SELECT DISTINCT * FROM cafe_order_details) d
    JOIN (SELECT DISTINCT * FROM cafe_orders) o USING (order_id)
    LEFT JOIN cafe_customers c ON c.customer_id = o.customer_id
    LEFT JOIN cafe_stores s ON s.store_id = o.store_id
    LEFT JOIN cafe_products p ON p.product_id = d.product_id
    WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
)"""
