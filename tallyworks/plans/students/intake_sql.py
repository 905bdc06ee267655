"""DuckDB reference queries for :mod:`.intake`."""

from tallyworks.functions.csv import NA_VALUES
from tallyworks.plans.students.inputs import ROLES

_FIELDS = [*ROLES.numeric, *ROLES.categorical, ROLES.target]
_NUMERIC_POSITIONS = [_FIELDS.index(column) + 1 for column in ROLES.numbers]
_TYPED_VALUES = ", ".join(
    f"IF(status = 'ok', answers[{position}], NULL)::{'BIGINT' if position in _NUMERIC_POSITIONS else 'VARCHAR'} AS {column}"
    for position, column in enumerate(_FIELDS, 1)
)

_WITH_FIELDS = """
WITH split_lines AS (
    SELECT line_id, line_no, raw_line,
           CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",\\r\\n]*),){20}') THEN [
               IF(f[1] = '"', replace(f[2:-3], '""', '"'), f[:-2])
               FOR f IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),')
           ] END AS fields
    FROM student_csv_lines
)"""

INGESTED_LINES = f"""{_WITH_FIELDS},
records AS (
    SELECT line_id, [IF(f IN ('', 'NA', 'N/A', 'null', 'None'), NULL, f) FOR f IN fields] AS answers
    FROM split_lines WHERE line_no <> 1 AND raw_line <> ''
),
judged AS (
    SELECT *, CASE WHEN answers IS NULL THEN 'bad_shape'
                   WHEN len([i FOR i IN {_NUMERIC_POSITIONS} IF NOT regexp_full_match(answers[i], '-?[0-9]{{1,9}}')]) > 0
                   THEN 'bad_number' ELSE 'ok' END AS status
    FROM records
)
SELECT line_id, status, {_TYPED_VALUES} FROM judged
"""

INFERRED_COLUMNS = f"""{_WITH_FIELDS},
cells AS (SELECT line_id, line_no, unnest(fields) AS f, generate_subscripts(fields, 1) AS place FROM split_lines),
counts AS (
    SELECT place::INT AS column_no, arg_min(f, line_id) FILTER (line_no = 1) AS column_name,
           count(*) FILTER (line_no <> 1 AND f IN ('', 'NA', 'N/A', 'null', 'None')) AS n_missing,
           count(*) FILTER (line_no <> 1 AND regexp_full_match(f, '-?[0-9]{{1,18}}')) AS n_integer,
           count(*) FILTER (line_no <> 1 AND regexp_full_match(f, '-?[0-9]+[.][0-9]+')) AS n_decimal,
           count(*) FILTER (line_no <> 1) - n_missing - n_integer - n_decimal AS n_text
    FROM range(1, 21) AS places(place) LEFT JOIN cells USING (place) GROUP BY place
)
SELECT column_no, column_name,
       CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       n_missing, n_integer, n_decimal, n_text
FROM counts
"""

TYPED_CELLS = f"""
WITH sound AS (
    SELECT line_id, file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS place,
           [IF(f[1] = '"', replace(f[2:-3], '""', '"'), f[:-2])
            FOR f IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),')] AS fields
    FROM student_csv_lines
    WHERE trim(raw_line, ' ') <> '' AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+')
),
texts AS (
    SELECT record.line_id, file_name, generate_subscripts(header.fields, 1)::INT AS column_no,
           unnest(header.fields) AS column_name, unnest(record.fields) AS field
    FROM sound record JOIN sound header USING (file_name)
    WHERE header.place = 1 AND record.place > 1 AND len(record.fields) <= len(header.fields)
),
cells AS (SELECT *, IF(field IN {NA_VALUES}, NULL, field) AS v FROM texts),
types AS (
    SELECT file_name, column_no,
           CASE WHEN bool_and(regexp_full_match(v, ' *[+-]?[0-9]+ *') AND try_cast(v AS BIGINT) IS NOT NULL)
                THEN 'bigint'
                WHEN bool_and(regexp_full_match(v, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'))
                THEN 'double'
                WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END AS kind
    FROM cells WHERE v IS NOT NULL GROUP BY ALL
)
SELECT line_id, column_no, file_name, column_name, coalesce(kind, 'double') AS inferred_type,
       IF(kind = 'bigint', v, NULL)::BIGINT AS bigint_value, IF(kind = 'double', v, NULL)::DOUBLE AS double_value,
       IF(kind = 'boolean', v, NULL)::BOOLEAN AS boolean_value, IF(kind = 'string', v, NULL) AS string_value
FROM cells LEFT JOIN types USING (file_name, column_no)
"""
