"""Test loading CSV files without a schema. The malformed lines are synthetic."""

import datetime

from tallyworks.plans.students.intake import untidy_csv_load
from tallyworks.plans.students.intake_sql import TYPED_CELLS
from tallyworks.sources.store import latest_release
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.tables import write_source

NOON = datetime.datetime(2025, 11, 1, 12)


def write_csv_lines_source(source_dir, files):
    lines = [
        (name, line_no, NOON, line)
        for name, texts in files.items()
        for line_no, line in enumerate(texts, 1)
    ]
    return write_source(
        source_dir, {"student_csv_lines": [(-i, *line) for i, line in enumerate(lines)]}
    )


def test_infers_header_and_types_per_file(spark, tmp_path, at_any_size):
    files = {
        "a.csv": [
            "  ",
            'bro"ken',
            'id,"long, id",flag,note,,note',
            "9223372036854775807,9223372036854775808,TRUE, NA,NA,1",
            '" +7 ",1.,false,"say ""ờ""",-nan,true',
            "#N/A N/A,.5e1",
            "1,2,3,4,5,6,7",
            '"unclosed',
        ],
        "b.csv": ["id", "inf", '""', "a\rb"],
        "empty.csv": ["id"],
        "broken.csv": ['"'],
    }
    source = write_csv_lines_source(tmp_path / "source", files)

    for _ in range(2):
        untidy_csv_load(spark, source, tmp_path / "out")

    release = latest_release(spark, tmp_path / "out")
    assert_matches_sql(release.read("typed_cells"), source, TYPED_CELLS)
    names = ("id", "long, id", "flag", "note", "", "note")
    types = "bigint double boolean string double string".split()
    columns = [
        ("a.csv", column_no, *column)
        for column_no, column in enumerate(zip(names, types), 1)
    ]
    assert_rows(
        release.read("file_schemas"),
        [*columns, ("b.csv", 1, "id", "string"), ("empty.csv", 1, "id", "double")],
    )
    rejected = [
        ("a.csv", 2, 'bro"ken', "bad_quotes"),
        ("a.csv", 7, "1,2,3,4,5,6,7", "too_many_fields"),
        ("a.csv", 8, '"unclosed', "bad_quotes"),
        ("broken.csv", 1, '"', "bad_quotes"),
    ]
    assert_rows(release.read("quarantine").drop("line_id"), rejected)


def test_parses_all_fields_of_wide_quoted_record(spark, tmp_path):
    line = ",".join(f'"{i}"' for i in range(20_000))
    cells_df = untidy_csv_load(
        spark, write_csv_lines_source(tmp_path, {"wide.csv": [line, line]})
    )
    assert_rows(
        cells_df.select("column_no", "bigint_value"),
        [(i + 1, i) for i in range(20_000)],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert untidy_csv_load(spark, write_csv_lines_source(tmp_path, {})).isEmpty()
