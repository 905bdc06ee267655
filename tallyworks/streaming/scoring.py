"""Score new student records as their CSV files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.csv_records import parse_records
from tallyworks.operators.sizing import spread
from tallyworks.plans.students.inputs import read_prepared
from tallyworks.plans.students.intake import (
    get_csv_record_schema,
    rejected_lines,
    materialize_validated_records,
)
from tallyworks.plans.students.models import Predictor
from tallyworks.sources.catalog import read_stream
from tallyworks.sources.store import Release, latest_release, publish
from tallyworks.streaming.runner import run_stream
from tallyworks.workspace import resolve_output_location


def stream_exam_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    models: str | None = None,
) -> DataFrame:
    """Append the polynomial model's prediction for each valid record, and quarantine invalid lines.

    ``models`` is the output location of a study. If omitted, the first run trains and saves the models that all
    later runs use. Models are never trained on the stream. Returns the outcome of every line processed so far.
    """
    output = resolve_output_location(spark, output)
    if models is None and "models" not in latest_release(spark, output).state:
        with publish(spark, output) as release:
            Predictor.train(*read_prepared(spark, source)).save(release)
    predictor = Predictor.load(spark, models or output)

    def score_batch(lines: DataFrame, release: Release) -> None:
        records = materialize_validated_records(
            parse_records(spread(lines), get_csv_record_schema())
        )
        scored_df = predictor.score(records.filter("status = 'ok'"), ["polynomial"])
        predictions = scored_df.selectExpr(
            "line_id", "file_name", "status", "polynomial_score AS predicted_score"
        )
        release.append("predictions", predictions)
        release.append("quarantine", rejected_lines(records))

    final_release = run_stream(
        read_stream(spark, source, "student_csv_lines", files_per_batch),
        output,
        score_batch,
    )
    rejected_df = final_release.read("quarantine").selectExpr(
        "line_id", "file_name", "reason AS status"
    )
    return final_release.read("predictions").unionByName(
        rejected_df, allowMissingColumns=True
    )
