"""DuckDB reference queries for :mod:`.features`."""

from tallyworks.plans.students.inputs import MODE_IMPUTED_COLUMNS, ROLES
from tallyworks.plans.students.inputs_sql import (
    CAPPED_COLUMNS,
    IMPUTED_COLUMNS,
    QUARTILES_AND_FENCES,
    SPLIT,
    WITH_CELLS,
    build_pivot_expressions,
)

# Label-encodes (``coded``) and one-hot encodes (``indicators``) ``answers``, fitting levels on rows flagged ``seen``.
_ENCODING_CTE = f"""
levels AS (
    SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY v) - 1)::INT AS code
    FROM (SELECT DISTINCT column_name, v FROM answers WHERE seen AND v IS NOT NULL)
),
coded AS (SELECT student_id, column_name, code FROM answers LEFT JOIN levels USING (column_name, v)),
indicators AS (
    SELECT student_id, [list_position({ROLES.nominal}, column_name), code] AS place,
           column_name || '_' || levels.v AS name, (answers.v IS NOT DISTINCT FROM levels.v)::INT AS is_set
    FROM answers JOIN levels USING (column_name) WHERE code > 0 AND column_name IN {ROLES.nominal}
)"""

_WITH_RAW_VALUES_ENCODED = f"""{WITH_CELLS},
answers AS (SELECT *, true AS seen FROM texts), {_ENCODING_CTE}"""

# Defines ``feature_table``, fitting on rows that match the {seen} predicate and capping the columns in {capped}.
_WITH_PREPARATION = f"""{WITH_CELLS},
usable AS (
    SELECT student_id, {SPLIT} AS split, {{seen}} AS seen
    FROM students WHERE {" AND ".join(f"{column} IS NOT NULL" for column in ROLES.numbers)}
),
seen_modes AS (
    SELECT column_name, first(v ORDER BY n DESC, v) AS mode_value
    FROM (SELECT column_name, v, count(v) AS n FROM texts JOIN usable USING (student_id) WHERE seen GROUP BY ALL)
    GROUP BY column_name
),
answers AS (
    SELECT student_id, column_name, coalesce(v, mode_value, '') AS v, seen
    FROM texts JOIN usable USING (student_id) JOIN seen_modes USING (column_name)
), {_ENCODING_CTE},
seen_fences AS (
    SELECT column_name, {QUARTILES_AND_FENCES}
    FROM numbers JOIN usable USING (student_id) WHERE seen AND column_name IN {{capped}} GROUP BY column_name
),
whole_numbers AS (
    SELECT student_id, split, column_name, trunc(least(greatest(v, lower_fence), upper_fence))::BIGINT AS v
    FROM numbers JOIN usable USING (student_id) LEFT JOIN seen_fences USING (column_name)
),
scales AS (
    SELECT column_name, avg(v) AS mean, coalesce(nullif(stddev_pop(v), 0), 1) AS deviation
    FROM whole_numbers WHERE split = 'train' GROUP BY column_name
),
feature_table AS (
    SELECT * REPLACE (coalesce(dummies, []) AS dummies)
    FROM (
        SELECT student_id, split, max(v) FILTER (column_name = 'exam_score') AS label,
               {build_pivot_expressions("(v - mean) / deviation", ROLES.numeric)}
        FROM whole_numbers LEFT JOIN scales USING (column_name) GROUP BY student_id, split
    )
    JOIN (SELECT student_id, {build_pivot_expressions("code", ROLES.ordinal)} FROM coded GROUP BY 1) USING (student_id)
    LEFT JOIN (SELECT student_id, list(is_set ORDER BY place) AS dummies FROM indicators GROUP BY 1)
        USING (student_id)
)"""

WITH_FEATURES = _WITH_PREPARATION.format(seen="true", capped=CAPPED_COLUMNS)

FEATURE_TABLE = f"""{WITH_FEATURES}
SELECT * FROM feature_table
"""

TRAIN_ONLY_FEATURE_TABLE = f"""
{_WITH_PREPARATION.format(seen="split = 'train'", capped=("hours_studied", "tutoring_sessions"))}
SELECT * FROM feature_table
"""

QUADRATIC_TERMS = f"""{WITH_FEATURES},
expanded AS (
    SELECT student_id, split, x || flatten([[x[i] * other FOR other IN x[i:]] FOR i IN range(1, len(x) + 1)]) AS terms
    FROM (SELECT *, [{", ".join([*ROLES.numeric, *ROLES.ordinal])}] || dummies::DOUBLE[] AS x FROM feature_table)
)
SELECT student_id, split, len(terms)::INT AS n_terms, terms FROM expanded
"""

IMPUTED_MODES = f"""{WITH_CELLS}
SELECT student_id, {build_pivot_expressions("coalesce(v, mode_value)", MODE_IMPUTED_COLUMNS)},
       (count(mode_value) FILTER (v IS NULL))::INT AS n_imputed
FROM texts LEFT JOIN modes USING (column_name) WHERE column_name IN {IMPUTED_COLUMNS} GROUP BY student_id
"""

CAPPED_OUTLIERS = f"""{WITH_CELLS}
SELECT student_id, {build_pivot_expressions("v", ROLES.capped)}, (count(*) FILTER (v <> raw))::INT AS n_capped
FROM capped GROUP BY student_id
"""

CAPPING_REPORT = f"""{WITH_CELLS}
SELECT column_name, lower_fence, upper_fence,
       count(*) FILTER (raw NOT BETWEEN lower_fence AND upper_fence) AS n_before,
       100 * n_before / nullif(count(student_id), 0) AS pct_before,
       count(*) FILTER (v NOT BETWEEN lower_fence AND upper_fence) AS n_after,
       100 * n_after / nullif(count(student_id), 0) AS pct_after
FROM unnest({ROLES.capped}) AS wanted(column_name)
LEFT JOIN capped USING (column_name) LEFT JOIN fences USING (column_name) GROUP BY 1, 2, 3
"""

ALPHABETICAL_CODES = f"""{_WITH_RAW_VALUES_ENCODED}
SELECT student_id, {build_pivot_expressions("code", ROLES.ordinal)} FROM coded GROUP BY student_id
"""

ORDINAL_CODES = """
SELECT student_id,
       list_position(['Secondary', 'Bachelor', 'Master'], parental_education_level) - 1
           AS parental_education_level,
       list_position(['Low', 'Medium', 'High'], motivation_level) - 1 AS motivation_level,
       list_position(['Low', 'Medium', 'High'], teacher_quality) - 1 AS teacher_quality
FROM students
"""

INDICATORS = f"""{_WITH_RAW_VALUES_ENCODED}
SELECT student_id, coalesce(list(is_set ORDER BY place) FILTER (is_set IS NOT NULL), []) AS indicators,
       coalesce(list(name ORDER BY place) FILTER (is_set = 1), []) AS active_names
FROM students LEFT JOIN indicators USING (student_id) GROUP BY student_id
"""

EXACT_SPLIT_AND_FOLDS = """
WITH shuffled AS (
    SELECT student_id, row_number() OVER (ORDER BY md5('42:' || student_id), student_id) AS place,
           count(*) OVER () AS n
    FROM students
),
sets AS (
    SELECT *, ceil(3 * n / 10) AS m,
           CASE WHEN place <= n - m THEN 'train' WHEN place <= n - m + ceil(m / 2) THEN 'valid'
                ELSE 'test' END AS split
    FROM shuffled
)
SELECT student_id, split,
       IF(split = 'train', ntile(5) OVER (PARTITION BY split ORDER BY place) - 1, NULL)::INT AS fold
FROM sets
"""

SCALED_INPUTS = f"""{WITH_CELLS},
sets AS (SELECT *, {SPLIT} AS split FROM numbers),
scales AS (
    SELECT column_name, avg(v) AS mean, coalesce(nullif(stddev_pop(v), 0), 1) AS deviation
    FROM sets WHERE split = 'train' GROUP BY column_name
)
SELECT student_id, split, {build_pivot_expressions("(v - mean) / deviation", ROLES.numeric)}
FROM sets LEFT JOIN scales USING (column_name) GROUP BY student_id, split
"""
