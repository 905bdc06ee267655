"""DuckDB SQL reference queries for :mod:`.catalogue`."""

_ATTRIBUTES = "item_name, karat, weight_g, list_price, showcase"

# Defines ``states``: a full catalogue snapshot as of each backup in ``chain``.
_STATES_CTE = f"""
bases AS (
    SELECT backup_no AS as_of, row_number() OVER (ORDER BY backup_no) AS night,
           lead(backup_no) OVER (ORDER BY backup_no) AS next_backup,
           max(max(backup_no) FILTER (backup_level = 0)) OVER (ORDER BY backup_no) AS base
    FROM chain GROUP BY backup_no
),
states AS (
    SELECT as_of, night, next_backup, item_id, backup_no, {_ATTRIBUTES}
    FROM bases JOIN chain
      ON backup_no <= as_of
     AND (backup_level = 0 AND backup_no = base OR backup_level = 1 AND (base IS NULL OR backup_no > base))
    QUALIFY row_number() OVER (PARTITION BY as_of, item_id ORDER BY backup_no DESC) = 1 AND NOT is_deleted
)"""

RESTORED_CATALOGUE = f"""
WITH chain AS (SELECT * FROM gold_backups), {_STATES_CTE}
SELECT item_id, backup_no, {_ATTRIBUTES} FROM states WHERE next_backup IS NULL
"""

CATALOGUE_ON_20_NOVEMBER = f"""
WITH chain AS (SELECT * FROM gold_backups WHERE taken_at <= '2025-11-20 12:00:00'), {_STATES_CTE}
SELECT item_id, backup_no, {_ATTRIBUTES} FROM states WHERE next_backup IS NULL
"""

ITEM_HISTORY = f"""
WITH chain AS (SELECT * FROM gold_backups), {_STATES_CTE},
runs AS (
    SELECT *, night - row_number() OVER (PARTITION BY item_id, {_ATTRIBUTES} ORDER BY night) AS run FROM states
)
SELECT item_id, min(as_of) AS from_backup, last(next_backup ORDER BY night) AS to_backup, {_ATTRIBUTES}
FROM runs GROUP BY item_id, run, {_ATTRIBUTES}
"""

_LATEST_BACKUP_CTE = f"""
full_rows AS (
    SELECT DISTINCT item_id, is_deleted, {_ATTRIBUTES}, dense_rank() OVER (ORDER BY backup_no DESC) AS age
    FROM gold_backups WHERE backup_level = 0
),
newer AS (SELECT item_id, {_ATTRIBUTES} FROM full_rows WHERE age = 1 AND NOT is_deleted)"""

_SNAPSHOT_DIFF = f"""
SELECT item_id, IF(item_id IN (SELECT item_id FROM older), 'update', 'insert') AS change_type, {_ATTRIBUTES}
FROM (FROM newer EXCEPT FROM older)
UNION ALL BY NAME
SELECT item_id, 'delete' AS change_type FROM older ANTI JOIN newer USING (item_id)
"""

BACKUP_INCREMENT = f"""
WITH {_LATEST_BACKUP_CTE},
older AS (SELECT item_id, {_ATTRIBUTES} FROM full_rows WHERE age = 2 AND NOT is_deleted)
{_SNAPSHOT_DIFF}"""

BACKUP_DRIFT = f"""
WITH {_LATEST_BACKUP_CTE},
chain AS (FROM gold_backups WHERE backup_no < (SELECT max(backup_no) FROM gold_backups WHERE backup_level = 0)),
{_STATES_CTE},
older AS (SELECT item_id, {_ATTRIBUTES} FROM states WHERE next_backup IS NULL)
{_SNAPSHOT_DIFF}"""
