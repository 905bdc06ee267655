import pytest

from tallyworks import cli
from tallyworks.sources.store import latest_release
from tests.support.compare import assert_rows


def test_passes_cli_options_as_job_parameters(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    options = [
        "--output",
        f"{tmp_path}/restored",
        "--moment",
        "2025-11-10",
        "--export",
        f"{tmp_path}/copy",
    ]

    cli.main(["gold_point_in_time_restore", str(data_dir / "sf0.001"), *options])

    restored_rows = (
        latest_release(spark, tmp_path / "restored").read("catalogue").collect()
    )
    assert {row.backup_no for row in restored_rows} == {1}
    assert_rows(spark.read.parquet(f"{tmp_path}/copy"), restored_rows)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
