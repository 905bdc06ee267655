"""DuckDB SQL fragments shared by the student reference queries."""

from tallyworks.plans.students.inputs import MODE_IMPUTED_COLUMNS, ROLES

CAPPED_COLUMNS = str(tuple(ROLES.capped))
IMPUTED_COLUMNS = str(MODE_IMPUTED_COLUMNS)

SPLIT = """CASE WHEN ('0x' || md5('42:' || student_id)[:8])::BIGINT % 100 < 70 THEN 'train'
                WHEN ('0x' || md5('42:' || student_id)[:8])::BIGINT % 100 < 85 THEN 'valid' ELSE 'test' END"""

# Aggregate expressions for the quartiles and IQR fences of one column's values ``v``.
QUARTILES_AND_FENCES = """
    quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
    q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence"""

# Unpivots into ``numbers`` and ``texts`` (one row per student and column) and computes their ``fences`` and ``modes``.
# ``capped`` is ``numbers`` after outlier capping.
WITH_CELLS = f"""
WITH numbers AS (
    SELECT student_id, column_name, v
    FROM students UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(ROLES.numbers)}))
),
texts AS (
    SELECT student_id, column_name, v
    FROM students UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(ROLES.categorical)}))
),
fences AS (SELECT column_name, {QUARTILES_AND_FENCES} FROM numbers GROUP BY column_name),
modes AS (
    SELECT column_name, first(v ORDER BY n DESC, v) AS mode_value
    FROM (SELECT column_name, v, count(*) AS n FROM texts WHERE v IS NOT NULL GROUP BY ALL) GROUP BY ALL
),
capped AS (
    SELECT student_id, column_name, numbers.v AS raw,
           IF(column_name IN {CAPPED_COLUMNS} AND raw IS NOT NULL, least(greatest(raw, lower_fence), upper_fence), raw) AS v
    FROM numbers JOIN fences USING (column_name)
)"""


def build_pivot_expressions(
    value_expr: str, columns: list[str] | tuple[str, ...]
) -> str:
    """Build aggregate expressions that pivot each student's rows from long to wide format."""
    return ", ".join(
        f"max({value_expr}) FILTER (column_name = '{column}') AS {column}"
        for column in columns
    )
