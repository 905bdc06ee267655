"""Input tables and their declared schemas.

A source is a directory containing each table as ``<name>.parquet``, either a single file or a directory of files.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.sources.footers import input_files, require_schema, find_schema_errors

SCHEMAS = {
    "students": """
        student_id bigint, hours_studied bigint, attendance bigint, previous_scores bigint,
        tutoring_sessions bigint, sleep_hours bigint, physical_activity bigint,
        parental_education_level string, motivation_level string, teacher_quality string, gender string,
        school_type string, distance_from_home string, parental_involvement string,
        access_to_resources string, extracurricular_activities string, internet_access string,
        family_income string, peer_influence string, learning_disabilities string, exam_score bigint""",
    "student_csv_lines": """
        line_id bigint, file_name string, line_no int, received_at timestamp_ntz, raw_line string""",
    "cafe_customers": """
        customer_id bigint, customer_name string, tier string, gender string, app_joined_on date""",
    "cafe_orders": """
        order_id bigint, customer_id bigint, store_id bigint, ordered_at timestamp_ntz, channel string,
        payment_method string, loaded_at timestamp_ntz, note string""",
    "cafe_order_details": """
        detail_id bigint, order_id bigint, product_id bigint, category string, quantity int,
        unit_price decimal(12,2)""",
    "cafe_products": "product_id bigint, product_name string, unit_cost decimal(12,2)",
    "cafe_stores": "store_id bigint, store_name string, city string",
    "app_events": """
        event_id bigint, customer_id bigint, event_name string, event_ts timestamp_ntz, platform string,
        received_at timestamp_ntz""",
    "gold_movements": """
        movement_id bigint, item_id bigint, kind string, qty int, unit_price decimal(14,2),
        moved_at timestamp_ntz, posted_at timestamp_ntz, note string""",
    "gold_backups": """
        item_id bigint, backup_no int, backup_level int, taken_at timestamp_ntz, is_deleted boolean,
        item_name string, karat int, weight_g decimal(9,3), list_price decimal(14,2), showcase string""",
    "legal_pages": "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string",
    "legal_gazetteer": "term_id bigint, phrase string, entity_label string",
}


def read_table(
    spark: SparkSession, source: str, name: str, allow_missing: bool = False
) -> DataFrame:
    """Read a table's declared columns, failing fast if any file has a missing column or a type mismatch.

    With ``allow_missing``, columns missing from every file are dropped, for jobs that treat them as optional.
    """
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    df = spark.read.schema(expected_schema).parquet(f"{source}/{name}.parquet")
    files = input_files(df)
    if allow_missing:
        missing_df = (
            find_schema_errors(spark, files, expected_schema)
            .filter("fault = 'missing'")
            .groupBy("column_name")
            .count()
        )
        df = df.drop(
            *(
                column
                for column, n_files in missing_df.collect()
                if n_files == len(files)
            )
        )
    require_schema(
        spark,
        files,
        StructType([field for field in expected_schema if field.name in df.columns]),
        name,
    )
    return df


def read_stream(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files, oldest first. Existing files are validated as in :func:`read_table`."""
    # By default, Spark silently skips late-arriving files whose timestamp is over a week older than the newest file's.
    reader = spark.readStream.schema(read_table(spark, source, name).schema).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark can stream a single file only through a glob; the braces turn the exact name into one.
    return reader.parquet(f"{source}/{{{name}.parquet}}")


def with_file_uris(stream_df: DataFrame) -> DataFrame:
    """Add ``_file_uri`` so that :func:`validate_batch_schema` can check a long-running stream's micro-batches."""
    return stream_df.selectExpr("*", "_metadata.file_path AS _file_uri")


def validate_batch_schema(batch_df: DataFrame, name: str) -> DataFrame:
    """Validate a micro-batch's source files against the named table's schema and drop ``_file_uri``."""
    files = [
        unquote(uri) for (uri,) in batch_df.select("_file_uri").distinct().collect()
    ]
    df = batch_df.drop("_file_uri")
    require_schema(
        batch_df.sparkSession, files, StructType.fromDDL(SCHEMAS[name]), name
    )
    return df
