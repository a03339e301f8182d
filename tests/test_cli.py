"""End-to-end CLI tests, from CSV ingestion to warehouse queries."""

import pytest

from shutterhouse.cli import main, discover_jobs
from shutterhouse.plans.installation import set_up_installation
from tests import gallery
from tests.exact_results import SQL_PARITY_CASES
from tests.helpers import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_commands_succeed_on_new_installation(spark, tmp_path):
    feeds_dir = gallery.write_feeds(tmp_path / "feeds")
    output_dir = str(tmp_path / "answer")
    warehouse_dir = set_up_installation(
        spark, feeds_dir, str(tmp_path), gallery.SECOND, gallery.EPOCH
    ).root
    operational_dir = str(tmp_path / "operational")
    common_args = [
        warehouse_dir,
        "--operational",
        operational_dir,
        "--date",
        str(gallery.THIRD),
    ]
    query = """
        SELECT full_date, sum(total_files)
        FROM fact_mediafile_activity JOIN dim_date ON date_key = dim_date.id GROUP BY full_date
    """
    for command in (
        ["load", *common_args, "--no-audit"],
        ["restate", *common_args, "--since", str(gallery.SECOND)],
        ["repair", *common_args],
        ["erase", *common_args],
        [
            "import",
            f"{feeds_dir}/feed_duplicates.csv",
            operational_dir,
            "--only",
            "feed_duplicates",
        ],
        [
            "cycle",
            feeds_dir,
            operational_dir,
            warehouse_dir,
            "--date",
            str(gallery.THIRD),
        ],
        ["compact", warehouse_dir, "dim_date"],
        ["audit", operational_dir],
        ["sql", warehouse_dir, query, "--output", output_dir],
    ):
        assert main(command) == 0
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [
        (gallery.SECOND, 2),
        (gallery.THIRD, 2),
    ]


def test_invalid_input_logs_error_and_returns_exit_code_1(tmp_path, caplog):
    feeds_dir = gallery.write_feeds(tmp_path / "feeds")
    missing_dir = str(tmp_path / "nowhere")
    assert main(["import", feeds_dir, missing_dir, "--strict"]) == 1
    assert (
        main(["load", str(tmp_path / "warehouse"), "--operational", missing_dir]) == 1
    )
    assert "bad_favorite" in caplog.text and "no users" in caplog.text


def test_every_job_can_be_run_by_name(awkward_dir, capsys):
    assert {case.job for case in SQL_PARITY_CASES} <= set(discover_jobs().values())
    assert main(["job", awkward_dir, "check_rules"]) == 0
    assert "trash_not_before_upload" in capsys.readouterr().out
