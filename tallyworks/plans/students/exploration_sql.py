"""DuckDB reference queries for :mod:`.exploration`."""

from tallyworks.plans.students.features_sql import WITH_FEATURES
from tallyworks.plans.students.inputs import ROLES
from tallyworks.plans.students.inputs_sql import (
    CAPPED_COLUMNS,
    IMPUTED_COLUMNS,
    QUARTILES_AND_FENCES,
    WITH_CELLS,
)

_SURVEY_COLUMNS = [*ROLES.numeric, *ROLES.categorical, ROLES.target]

_RANGES_CTE = """
ranges AS (
    SELECT column_name, min(v)::HUGEINT AS low, max(v)::HUGEINT AS high, count(v) AS n,
           stddev_samp(v) * n ** -0.2 AS h, IF(count(DISTINCT v) < 15, count(DISTINCT v), 20) AS k
    FROM numbers WHERE v IS NOT NULL GROUP BY column_name
)"""

COLUMN_PROFILE = f"""{WITH_CELLS},
cells AS (
    SELECT *, count(text) OVER (PARTITION BY column_name, text) AS frequency
    FROM (SELECT student_id, column_name, v::VARCHAR AS text, v FROM numbers
          UNION ALL SELECT student_id, column_name, v, NULL FROM texts)
)
SELECT column_name, list_position({_SURVEY_COLUMNS}, column_name) AS column_no,
       IF(column_name IN {ROLES.numbers}, 'bigint', 'string') AS data_type,
       count(student_id) AS n_rows, count(text) AS n_filled, n_rows - n_filled AS n_null,
       count(DISTINCT text) AS n_distinct, first(text ORDER BY frequency DESC, v, text) AS mode_value,
       avg(v) AS mean, stddev_samp(v) AS std, min(v)::DOUBLE AS min_value, quantile_cont(v, 0.25) AS q1,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v)::DOUBLE AS max_value
FROM unnest({_SURVEY_COLUMNS}) AS answers(column_name) LEFT JOIN cells USING (column_name) GROUP BY column_name
"""

FIRST_AND_LAST_ROWS = """
SELECT student_id, row_number() OVER (ORDER BY student_id) - 1 AS row_no, * EXCLUDE (student_id)
FROM students QUALIFY row_no < 5 OR row_no >= count(*) OVER () - 5
"""

DUPLICATE_ROWS = """
SELECT count(*) AS n_rows, 20 AS n_columns, count(DISTINCT answers) AS n_distinct,
       n_rows - n_distinct AS n_duplicates
FROM (SELECT * EXCLUDE (student_id) FROM students) AS answers
"""

MISSING_VALUES = f"""{WITH_CELLS}
SELECT column_name, count(*) - count(v) AS n_missing,
       (round_even(10000 * n_missing / count(*), 0) / 100)::DECIMAL(5,2) AS missing_pct,
       missing_pct::DOUBLE || ' %' AS pct_label
FROM (SELECT column_name, v::VARCHAR AS v FROM numbers UNION ALL SELECT column_name, v FROM texts)
GROUP BY column_name HAVING n_missing > 0
"""

CATEGORY_COUNTS = f"""{WITH_CELLS}
SELECT column_name, coalesce(v, IF(column_name IN {IMPUTED_COLUMNS}, mode_value, NULL)) AS level_name,
       count(*) AS n_students
FROM texts JOIN modes USING (column_name) WHERE level_name IS NOT NULL GROUP BY ALL
"""

HISTOGRAMS = f"""{WITH_CELLS}, {_RANGES_CTE},
bins AS (SELECT *, unnest(range(1, k + 1))::INT AS bin_no FROM ranges)
SELECT column_name, bin_no,
       IF(k = 1, low::DOUBLE - 0.5, low + (high - low) * (bin_no - 1) / k) AS bin_low,
       IF(k = 1, low::DOUBLE + 0.5, low + (high - low) * bin_no / k) AS bin_high,
       count(*) FILTER ((v - low) * k >= (high - low) * (bin_no - 1)
                        AND ((v - low) * k < (high - low) * bin_no OR bin_no = k)) AS n_values
FROM bins JOIN numbers USING (column_name) GROUP BY ALL
"""

DENSITY_CURVES = f"""{WITH_CELLS}, {_RANGES_CTE},
points AS (SELECT *, unnest(range(1, 201))::INT AS point_no FROM ranges WHERE high > low),
counts AS (SELECT column_name, v, count(*) AS times FROM numbers GROUP BY ALL)
SELECT column_name, point_no, low + (high - low) * (point_no - 1) / 199 AS x,
       sum(times * exp(-pow((low + (high - low) * (point_no - 1) / 199 - v) / h, 2) / 2))
           / (n * h * sqrt(2 * pi())) AS density,
       density * n * (high - low) / k AS scaled_count
FROM points JOIN counts USING (column_name) GROUP BY column_name, point_no, low, high, n, h, k
"""

BOX_PLOTS = f"""{WITH_CELLS},
stages AS (
    SELECT 'raw' AS stage, column_name, v::DOUBLE AS v FROM numbers WHERE v IS NOT NULL
    UNION ALL SELECT 'capped', column_name, v FROM capped WHERE v IS NOT NULL
),
boxes AS (SELECT stage, column_name, {QUARTILES_AND_FENCES} FROM stages GROUP BY stage, column_name)
SELECT boxes.*, min(v) FILTER (v BETWEEN lower_fence AND upper_fence) AS whisker_low,
       max(v) FILTER (v BETWEEN lower_fence AND upper_fence) AS whisker_high,
       count(*) FILTER (v NOT BETWEEN lower_fence AND upper_fence) AS n_outliers
FROM boxes JOIN stages USING (stage, column_name) GROUP BY ALL
"""

OUTLIER_VALUES = f"""{WITH_CELLS}
SELECT column_name, student_id, v AS outlier_value,
       row_number() OVER (PARTITION BY column_name ORDER BY v DESC, student_id) AS value_no,
       lower_fence, upper_fence, count(*) OVER (PARTITION BY column_name) AS n_outliers
FROM numbers JOIN fences USING (column_name)
WHERE column_name IN {CAPPED_COLUMNS} AND v NOT BETWEEN lower_fence AND upper_fence
"""

CORRELATION_MATRIX = f"""{WITH_CELLS},
with_blank_row AS (FROM capped UNION ALL BY NAME SELECT unnest({ROLES.numbers}) AS column_name),
cells AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.v + b.v) AS n_pairs,
           nullif(corr(a.v, b.v), 'NaN') AS r,
           list_position({ROLES.numbers}, column_a) > list_position({ROLES.numbers}, column_b) AS is_lower
    FROM with_blank_row a JOIN with_blank_row b ON a.student_id IS NOT DISTINCT FROM b.student_id GROUP BY 1, 2
)
SELECT column_a, column_b, n_pairs, r, IF(is_lower, upper(column_a), NULL) AS heatmap_row,
       IF(is_lower, upper(column_b), NULL) AS heatmap_column,
       IF(is_lower, round_even(r * 100, 0) / 100, NULL)::DECIMAL(3,2) AS heatmap_r
FROM cells
"""

TARGET_CORRELATION = f"""{WITH_FEATURES},
features AS (
    SELECT student_id, column_name AS feature, v FROM whole_numbers
    UNION ALL SELECT student_id, column_name, code FROM coded WHERE column_name IN {ROLES.ordinal}
    UNION ALL SELECT student_id, name, is_set FROM indicators
    UNION ALL SELECT NULL, unnest({[*ROLES.numbers, *ROLES.ordinal]}), NULL
),
correlations AS (
    SELECT feature, nullif(corr(v, label), 'NaN') AS r
    FROM features LEFT JOIN feature_table USING (student_id) GROUP BY feature
)
SELECT *, (row_number() OVER (ORDER BY round(r, 12) DESC NULLS LAST, feature))::INT AS rank_no FROM correlations
"""
