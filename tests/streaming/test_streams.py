"""Each stream's final output must match a batch computation over all rows, regardless of arrival order or batching."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.plans.students.intake_sql import INGESTED_LINES
from tallyworks.sources.catalog import SCHEMAS
from tallyworks.sources.files import Folder
from tallyworks.streaming import (
    annotation,
    app,
    app_sql,
    orders,
    orders_sql,
    scoring,
    stock,
    stock_sql,
)
from tests.support import plain_text
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_rows
from tests.support.plain_models import get_reference_study
from tests.support.tables import add_file, read_rows, run_sql


def make_sql_reference(sql):
    return lambda source: [row.values() for row in run_sql(source, sql)]


def scored_lines(source):
    file_names = {
        line["line_id"]: line["file_name"]
        for line in read_rows(source, "student_csv_lines")
    }
    records = run_sql(source, INGESTED_LINES)
    scored = get_reference_study(source).score(
        [record for record in records if record["status"] == "ok"]
    )
    rejected = [
        (r["line_id"], r["status"], None, None) for r in records if r["status"] != "ok"
    ]
    return [
        (line_id, file_names[line_id], status, score)
        for line_id, status, _, score in [*scored, *rejected]
    ]


def tagged_pages(source):
    documents = plain_text.tagged_documents(source)
    return [
        (page["url"], page["page_id"], page["fetched_at"], *annotations)
        for page, *annotations in documents
    ]


# Maps each streaming job to its input table and batch reference implementation.
STREAMS = {
    stock.gold_stock_posting: (
        "gold_movements",
        make_sql_reference(stock_sql.POSTED_STOCK),
    ),
    stock.stream_gold_sales: (
        "gold_movements",
        make_sql_reference(stock_sql.DAILY_GOLD_SALES),
    ),
    orders.stream_hourly_sales: (
        "cafe_orders",
        make_sql_reference(orders_sql.HOURLY_CHANNEL_SALES),
    ),
    orders.stream_rfm_metrics: (
        "cafe_orders",
        make_sql_reference(orders_sql.CUSTOMER_METRICS),
    ),
    orders.stream_store_sales: (
        "cafe_orders",
        make_sql_reference(orders_sql.DAILY_WINDOW_SALES),
    ),
    app.stream_funnel_progress: (
        "app_events",
        make_sql_reference(app_sql.FUNNEL_PROGRESS),
    ),
    app.stream_abandoned_carts: (
        "app_events",
        make_sql_reference(app_sql.ABANDONED_CARTS),
    ),
    scoring.stream_exam_scoring: ("student_csv_lines", scored_lines),
    annotation.stream_legal_annotation: ("legal_pages", tagged_pages),
}


@pytest.mark.parametrize("job", STREAMS)
def test_single_batch_matches_reference(spark, source, job):
    _, reference = STREAMS[job]
    assert_rows(job(spark, source), reference(source), tolerance=1e-7)


@pytest.mark.parametrize("job", STREAMS)
def test_out_of_order_batches_recover_from_publish_crashes(
    spark, awkward_source, tmp_path, monkeypatch, job
):
    input_table, reference = STREAMS[job]
    source = tmp_path / "source"
    output = tmp_path / "output"
    rows = generate_edge_case_tables()[input_table]
    random.Random(1).shuffle(rows)
    add_file(source, input_table, rows[0::3])
    for table in SCHEMAS.keys() - {input_table}:
        (source / f"{table}.parquet").symlink_to(
            Path(awkward_source, f"{table}.parquet")
        )
    job(spark, str(source), output, 1)

    add_file(source, input_table, rows[1::3])
    for manifest_is_written in (False, True):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(
                Folder,
                "create",
                make_crash_hook(Folder.create if manifest_is_written else None),
            )
            job(spark, str(source), output, 1)

    add_file(source, input_table, rows[2::3])
    assert_rows(
        job(spark, str(source), output, 1), reference(awkward_source), tolerance=1e-7
    )


def make_crash_hook(before_crash):
    def crash(*args):
        if before_crash:
            before_crash(*args)
        raise OSError("power cut")

    return crash
