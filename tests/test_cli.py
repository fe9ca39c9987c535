"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from webvane.cli import main
from webvane.jobs import JOBS


def get_help_output(capsys, *args: str) -> str:
    with pytest.raises(SystemExit, match="0"):
        main([*args, "--help"])
    return capsys.readouterr().out


def test_help_lists_jobs_and_their_options(capsys):
    main_help = get_help_output(capsys)
    assert all(name in main_help for name in JOBS)
    job_help = get_help_output(capsys, "publish_monthly_reports")
    assert "--technologies" in job_help and "--no-paint-by-technology" in job_help


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"- `{name}`: " not in readme] == []


def test_cli_options_override_config_file(spark, odd_dir, tmp_path):
    config_path = tmp_path / "config.json"
    config_path.write_text(
        json.dumps({"country": "xb", "technologies": ["Beta"], "top": 3})
    )
    job = "page_weight_by_technology"
    output_path = str(tmp_path / "saved")
    options = [
        "--config",
        str(config_path),
        "--country",
        "xa",
        "--year",
        "2018",
        "--save",
        output_path,
    ]
    assert main([job, odd_dir, *options]) == 0
    expected = JOBS[job](spark, odd_dir, technologies=["Beta"], year=2018).collect()
    assert expected
    assert_same_rows(spark.read.parquet(output_path), expected)


def test_prints_rows_without_save_option(odd_dir, capsys):
    assert main(["latest_snapshots", odd_dir]) == 0
    assert "2019_12_01" in capsys.readouterr().out


def test_rerun_reuses_existing_output(spark, odd_dir):
    output_root = Path(
        spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:"), "webvane"
    )

    def run_and_list_files() -> set[Path]:
        assert main(["stream_origin_appearances", odd_dir]) == 0
        assert main(["page_weight_rollup", odd_dir]) == 0
        return {
            *output_root.glob("*/appearances/**/*.parquet"),
            *output_root.glob("*/published/*"),
        }

    initial_files = run_and_list_files()
    assert {path.suffix for path in initial_files} >= {
        ".parquet",
        ".csv",
    } and run_and_list_files() == initial_files


def test_failed_job_prints_error_to_stderr(empty_dir, capsys):
    assert main(["local_origins", empty_dir, "--country", "zz"]) == 1
    assert "no snapshot for country 'zz'" in capsys.readouterr().err


@pytest.mark.parametrize(
    "text, complaint", [('{"contry": "xa"}', "contry"), ("[1]", "JSON")]
)
def test_rejects_invalid_config_file(empty_dir, tmp_path, capsys, text, complaint):
    (tmp_path / "config.json").write_text(text)
    assert (
        main(["fcp_monthly", empty_dir, "--config", str(tmp_path / "config.json")]) == 1
    )
    assert complaint in capsys.readouterr().err
