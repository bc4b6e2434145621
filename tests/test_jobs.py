"""The batch jobs and the command line: what they write, and what a rerun does."""

from __future__ import annotations

import json
import logging
from pathlib import Path

import pytest

from bidsieve.cli import main
from bidsieve.jobs import backfill, exports
from bidsieve.jobs.analysis import run_analysis
from bidsieve.queries import corrections, corrections_sql, scores_sql, validation_sql
from bidsieve.schema import FIELDS
from bidsieve.sources import dataset
from bidsieve.sources.exports import CSV_OPTIONS
from bidsieve.sources.published import read_published
from bidsieve.sources.scratch import new_scratch_path, scratch_scope
from bidsieve.sources.tables import Table
from tests.support import assert_same_rows, column, run_sql

# Made-up contracts; the last is invalid.
CSV_TEXT = f"""{",".join(FIELDS)}
A,1,c,1000,0,2023-01-01,6
B,2,c,2500000,10,02.01.2023,1
C,,c,5,0,2023-01-03,1
"""


@pytest.fixture
def csv_file(tmp_path) -> Path:
    path = tmp_path / "in" / "contracts.csv"
    path.parent.mkdir()
    path.write_text(CSV_TEXT)
    return path


def test_the_analysis_scores_writes_and_logs_the_valid_rows(
    spark, odd_dir, tmp_path, caplog
):
    source = str(tmp_path / "in")
    target = str(tmp_path / "out")
    dataset.read_contract_export(spark, odd_dir).write.options(**CSV_OPTIONS).csv(
        source
    )
    with caplog.at_level(logging.INFO, "bidsieve"):
        scores = run_analysis(spark, source, target, id_column="row_id")

    valid = run_sql(validation_sql.VALID_EXPORT_ROWS, odd_dir)
    assert_same_rows(scores.select(valid.column_names), valid)
    assert_same_rows(
        exports.read_scores(spark, target), scores.drop("row_id"), tolerance=0
    )
    assert f"holds {len(valid)} valid contracts" in caplog.text
    assert (
        f"High Risk (RED): {column(scores, 'risk_level').count('RED')} (" in caplog.text
    )
    assert sum(message.startswith("Lot ") for message in caplog.messages) == 10


def test_the_command_applies_settings_and_writes_the_dashboard(
    spark, csv_file, tmp_path
):
    settings = tmp_path / "settings.json"
    settings.write_text(
        json.dumps({"weights": {"price": 0, "concentration": 0, "splitting": 0}})
    )
    out = str(tmp_path / "out")
    board = tmp_path / "board"
    assert (
        main(
            [
                "analyze",
                str(csv_file),
                out,
                f"--settings={settings}",
                f"--dashboard={board}",
            ]
        )
        == 0
    )
    assert column(exports.read_scores(spark, out), "risk_score", "lot_id") == [0.6, 0.6]
    for name in ("panels", "full_analysis", "high_risk", "report"):
        assert any((board / name / "current").glob("part-*"))


@pytest.mark.parametrize("command", ["analyze", "audit"])
def test_the_commands_take_a_date_format_and_can_drop_unknown_customers(
    spark, csv_file, tmp_path, command
):
    # The added time lies in an hour that the clocks of the tests' time zone skip.
    csv_file.write_text(
        f"{CSV_TEXT}D,1,,5,0,2023-01-04,1\nE,1,e,5,0,2023-03-12 02:30:00,1"
    )
    options = ["--date-format=dd.MM.yyyy HH:mm", "--drop-unknown-customers"]
    assert main([command, str(csv_file), str(tmp_path / "out"), *options]) == 0
    written = spark.read.csv(f"{tmp_path}/out/current", header=True)
    assert column(written, "accept_date", "lot_id") == [
        "01.01.2023 00:00",
        "02.01.2023 00:00",
        "12.03.2023 02:30",
    ]


def test_the_analysis_leaves_only_its_result_in_the_scratch_folder(
    spark, csv_file, tmp_path
):
    with scratch_scope(spark):
        scores = run_analysis(spark, str(csv_file), str(tmp_path / "out"))
        folder = Path(new_scratch_path(spark).removeprefix("file:")).parent
        assert len(list(folder.iterdir())) == 1
        assert column(scores, "lot_id") == ["A", "B"]


def test_the_command_fails_before_writing_if_columns_are_missing(
    spark, csv_file, tmp_path, caplog
):
    csv_file.write_text(CSV_TEXT.replace("_bin", ""))
    assert main(["analyze", str(csv_file), str(tmp_path / "out")]) == 1
    assert "provider_bin, customer_bin" in caplog.text
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "arguments", [[], ["analyze"], ["stream", "price-screen", "inbox", "output"]]
)
def test_the_command_shows_its_usage_without_input(arguments, capsys):
    with pytest.raises(SystemExit) as stop:
        main(arguments)
    assert stop.value.code != 0
    assert "usage:" in capsys.readouterr().err


def test_the_other_commands_publish_their_tables(spark, csv_file, data_dir, tmp_path):
    assert (
        main(["uploads", str(csv_file.parent), f"{tmp_path}/uploads", "--downloads"])
        == 0
    )
    assert (
        len(list(tmp_path.glob("uploads/downloads/current/summary_report/*.txt"))) == 1
    )
    assert (
        read_published(spark, f"{tmp_path}/uploads/outcomes").first().valid_contracts
        == 2
    )

    assert main(["query", "rejected_rows", data_dir, f"{tmp_path}/query"]) == 0
    assert "lot_title" in read_published(spark, f"{tmp_path}/query/stored").columns

    dataset.read_contract_export(spark, data_dir).write.parquet(f"{tmp_path}/inbox")
    assert (
        main(["stream", "validate-export", f"{tmp_path}/inbox", f"{tmp_path}/stream"])
        == 0
    )
    quarantine = Table(spark, f"{tmp_path}/stream/quarantine").read()
    assert_same_rows(quarantine, read_published(spark, f"{tmp_path}/query/stored"))


def test_a_backfill_finishes_missing_years_and_reruns_single_ones(
    spark, contracts, data_dir, tmp_path
):
    path = str(tmp_path)
    expected = run_sql(scores_sql.SCORE_YEARS_RULES, data_dir)
    backfill.score_years(contracts, path, years=[2022])
    after_first = backfill.get_yearly_scores_table(spark, path).partitions()
    assert_same_rows(backfill.score_years(contracts, path), expected)

    complete = backfill.get_yearly_scores_table(spark, path).partitions()
    assert_same_rows(backfill.score_years(contracts, path, years=[2023]), expected)
    rerun = backfill.get_yearly_scores_table(spark, path).partitions()
    assert after_first == {2022: complete[2022]}
    assert [year for year in rerun if rerun[year] != complete[year]] == [2023]


def test_taking_in_the_same_corrections_again_changes_nothing(
    spark, odd_dir, tmp_path, side_by_side
):
    def check(job, sql: str) -> None:
        output = str(tmp_path / job.__name__)
        job(spark, odd_dir, output)
        assert_same_rows(job(spark, odd_dir, output), run_sql(sql, odd_dir))

    jobs = {
        "register": (corrections.merge_corrections, corrections_sql.CORRECTED_REGISTER),
        "profiles": (
            corrections.refresh_pair_profile,
            corrections_sql.CORRECTED_PAIR_PROFILE,
        ),
        "scores": (
            corrections.rescore_after_corrections,
            corrections_sql.LEVEL_CHANGES,
        ),
    }
    side_by_side(check, jobs)
