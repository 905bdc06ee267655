"""DuckDB SQL equivalents of the output tables of :mod:`.stock`."""

POSTED_STOCK = """
SELECT item_id, coalesce(sum(qty) FILTER (qty > 0), 0)::BIGINT AS qty_in,
       coalesce(-sum(qty) FILTER (qty < 0), 0)::BIGINT AS qty_out, qty_in - qty_out AS on_hand,
       coalesce(sum(-qty::BIGINT * unit_price) FILTER (kind = 'sale'), 0) AS sales_value,
       count(*) AS n_movements, max(moved_at) AS last_moved_at
FROM gold_movements GROUP BY item_id
"""

DAILY_GOLD_SALES = """
SELECT moved_at::DATE::TIMESTAMP AS window_start, count(*) AS n_sales, -sum(qty)::BIGINT AS quantity,
       -sum(qty::BIGINT * unit_price) AS sales
FROM gold_movements WHERE kind = 'sale' GROUP BY 1
"""
