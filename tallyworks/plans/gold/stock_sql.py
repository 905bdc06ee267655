"""DuckDB SQL reference queries for :mod:`.stock`."""

from tallyworks.plans.gold.catalogue_sql import RESTORED_CATALOGUE

DAILY_STOCK_BALANCE = """
SELECT *, (sum(net_qty) OVER (PARTITION BY item_id ORDER BY moved_on))::BIGINT AS balance
FROM (SELECT item_id, moved_at::DATE AS moved_on, sum(qty)::BIGINT AS net_qty FROM gold_movements GROUP BY ALL)
"""

OVERSOLD_SALES = """
SELECT movement_id, item_id, moved_at, qty, stock_before, -qty::BIGINT - greatest(stock_before, 0) AS short_qty
FROM (
    SELECT *, (sum(qty) OVER (PARTITION BY item_id ORDER BY moved_at, movement_id) - qty)::BIGINT AS stock_before
    FROM gold_movements
)
WHERE kind = 'sale' AND qty < 0 AND stock_before + qty < 0
"""

STOCK_VALUATION = f"""
SELECT item_id,
       CASE WHEN backup_no IS NULL THEN 'not_in_catalogue' WHEN total IS NULL THEN 'never_moved'
            WHEN total < 0 THEN 'negative' ELSE 'ok' END AS status,
       item_name, karat, coalesce(total, 0) AS on_hand, on_hand * weight_g AS stock_weight_g,
       on_hand * list_price AS stock_value
FROM ({RESTORED_CATALOGUE})
FULL JOIN (SELECT item_id, sum(qty)::BIGINT AS total FROM gold_movements GROUP BY item_id) USING (item_id)
"""

COSTED_SALES = """
WITH ledger AS (
    SELECT *, abs(qty::BIGINT) AS pieces,
           (sum(pieces) OVER (PARTITION BY item_id, qty > 0 ORDER BY moved_at, movement_id))::BIGINT AS high,
           high - pieces AS low
    FROM gold_movements
),
used AS (
    SELECT sale.movement_id, receipt.unit_price::DECIMAL(18,2) AS unit_cost,
           least(sale.high, receipt.high) - greatest(sale.low, receipt.low) AS n
    FROM (FROM ledger WHERE qty < 0) sale JOIN (FROM ledger WHERE qty > 0 AND unit_price IS NOT NULL) receipt
      ON receipt.item_id = sale.item_id AND receipt.low < sale.high AND sale.low < receipt.high
),
costs AS (SELECT movement_id, sum(n * unit_cost) AS amount, sum(n)::BIGINT AS costed FROM used GROUP BY 1)
SELECT movement_id, item_id, moved_at, pieces, pieces * unit_price AS sales_value, coalesce(amount, 0) AS cost,
       pieces - coalesce(costed, 0) AS uncosted_pieces, IF(uncosted_pieces = 0, sales_value - amount, NULL) AS profit
FROM ledger LEFT JOIN costs USING (movement_id) WHERE kind = 'sale' AND qty < 0
"""
