"""DataFrame assertions that ignore row order."""

import math

from tests.support.tables import run_sql


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that ``df`` has exactly the expected rows, comparing floats within a relative or absolute tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (df.collect(), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"\n columns {df.columns}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, source, sql):
    expected = run_sql(source, sql)
    if expected:
        assert df.columns == list(expected[0])
    assert_rows(df, [row.values() for row in expected])


def _row_sort_key(row):
    exact_values = [value for value in row if not isinstance(value, (float, list))]
    return [(value is None, str(type(value)), value) for value in exact_values], [
        v for v in row if isinstance(v, float)
    ]


def _values_match(a, b, tolerance):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
