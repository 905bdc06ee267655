"""Ingest CSV files of survey responses from new students."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.csv_cells import CsvFiles
from tallyworks.operators.csv_records import infer_columns, parse_records
from tallyworks.operators.sizing import spread
from tallyworks.plans.students.inputs import ROLES
from tallyworks.session import run_concurrently
from tallyworks.sources.catalog import SCHEMAS, read_table
from tallyworks.sources.store import publish
from tallyworks.workspace import materialize


def get_csv_record_schema() -> StructType:
    """Return the CSV record schema: the ``students`` schema without the ID column."""
    return StructType(
        [
            field
            for field in StructType.fromDDL(SCHEMAS["students"])
            if field.name != ROLES.key
        ]
    )


def read_records(spark: SparkSession, source: str) -> DataFrame:
    return parse_records(
        spread(read_table(spark, source, "student_csv_lines")), get_csv_record_schema()
    )


def materialize_validated_records(records: DataFrame) -> DataFrame:
    """Materialize parsed records for reuse across outputs, keeping ``raw_line`` only for rejected records."""
    return materialize(
        records.withColumn("raw_line", F.expr("IF(status = 'ok', NULL, raw_line)"))
    )


def rejected_lines(records: DataFrame) -> DataFrame:
    """Return each rejected line's location, raw text and rejection reason so it can be corrected."""
    rejected_df = records.filter("status <> 'ok'")
    return rejected_df.selectExpr(
        "line_id", "file_name", "line_no", "raw_line", "status AS reason"
    )


def student_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write valid records to ``new_students`` and invalid ones to ``quarantine``; return every record's status.

    Each run overwrites both tables, so reruns are idempotent.
    """
    survey_columns = get_csv_record_schema().names
    records = materialize_validated_records(read_records(spark, source))
    with publish(spark, output) as release:
        accepted_df, rejected_df = run_concurrently(
            spark,
            lambda: release.write(
                "new_students",
                records.filter("status = 'ok'").select("line_id", *survey_columns),
            ),
            lambda: release.write("quarantine", rejected_lines(records)),
        )
    return accepted_df.selectExpr(
        "line_id", "'ok' AS status", *survey_columns
    ).unionByName(
        rejected_df.selectExpr("line_id", "reason AS status"), allowMissingColumns=True
    )


def untidy_csv_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load CSV files with no declared schema, using each file's header and inferring types from all its records.

    Writes ``typed_cells``, ``file_schemas`` and ``quarantine``, and returns the cells. Short records are padded; those
    with extra fields or malformed quoting are quarantined. Each run overwrites all three tables, so reruns are idempotent.
    """
    files = CsvFiles.of(spread(read_table(spark, source, "student_csv_lines")))
    with publish(spark, output) as release:
        schemas, _ = run_concurrently(
            spark,
            lambda: release.write("file_schemas", files.schemas()),
            lambda: release.write("quarantine", files.rejected()),
        )
        return release.write("typed_cells", files.cells(schemas))


def csv_schema_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer column names and types from the uploaded files for comparison with the declared schema."""
    lines = spread(read_table(spark, source, "student_csv_lines"))
    return infer_columns(lines, len(get_csv_record_schema()), "line_id")
