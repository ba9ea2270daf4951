import inspect
from datetime import datetime

import pytest

from tallyworks import cli
from tallyworks.sources.table import Table
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_tables(
        tmp_path / "raw", retail_products=[(1, "A", "Bolt", "Parts", "x")]
    )


def test_cli_options_map_to_job_parameters(spark, data_dir, tmp_path, capsys):
    cli.main(
        [
            "clean_products",
            "--data-dir",
            data_dir,
            "--output-dir",
            str(tmp_path),
            "--run-time",
            "2030-01-02",
        ]
    )
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/retail_products").read(), "created_at"
    ) == [(datetime(2030, 1, 2),)]
    capsys.readouterr()
    cli.main(["show_table", "--path", f"{tmp_path}/retail_products"])
    assert "Bolt" in capsys.readouterr().out


def test_report_is_published_under_job_name(spark, data_dir, tmp_path):
    cli.main(["bad_numbers", "--data-dir", data_dir, "--output-dir", str(tmp_path)])
    report_df = Table(spark, f"{tmp_path}/bad_numbers").read()
    assert collect_sorted_rows(report_df, "column_name", "reason") == [
        ("cost", "missing"),
        ("price", "unreadable"),
    ]
