"""Tests for running jobs from the command line."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from shelfcast.__main__ import build_parser, main
from shelfcast.jobs import JOBS
from tests.comparison import assert_same_rows, get_expected_rows


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


@pytest.mark.parametrize(
    "job, options, kept",
    [
        ("forecast_freshness", "--run-date 2022-09-05 --stores 57", "store_id = 57"),
        ("forecast_feature_table", "--stores 571", "store_id = 571"),
        ("city_weather_history", "--city Север", "city = 'Север'"),
    ],
)
def test_job_applies_options_and_exports_result(
    spark, awkward_chain, out_dir, job, options, kept
):
    main([job, "--data-dir", awkward_chain, "--export", out_dir, *options.split()])
    expected = get_expected_rows(awkward_chain, job, kept)
    assert expected.num_rows > 0
    assert_same_rows(spark.read.parquet(out_dir), expected)


def test_csv_export_is_readable_by_standard_parser(spark, awkward_chain, out_dir):
    main(["item_master", "--data-dir", awkward_chain, "--export", out_dir, "--csv"])
    item_names = {}
    for part_path in Path(out_dir).glob("*.csv"):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            item_names |= {
                int(row["item_id"]): row["item_name"]
                for row in csv.DictReader(csv_file)
            }
    expected = get_expected_rows(awkward_chain, "item_master").to_pylist()
    assert item_names == {row["item_id"]: row["item_name"] or "" for row in expected}


@pytest.mark.parametrize("job", ["price_validity_intervals", "stream_latest_stock"])
def test_missing_data_dir_raises_file_not_found(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        main([job, "--data-dir", str(tmp_path / "nowhere")])


def test_date_dependent_job_requires_run_date(capsys):
    with pytest.raises(SystemExit):
        main(["weekly_planning_run", "--data-dir", "anywhere"])
    assert "--run-date" in capsys.readouterr().err
