"""Tests for the central folder audit and per-upload downloads. All file contents are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from bidsieve import DEFAULTS, audit_folder, score_contracts
from bidsieve.jobs import downloads, exports
from bidsieve.jobs.uploads import UPLOAD_SCOPE, score_uploads
from bidsieve.plans.reports import high_risk_contracts
from bidsieve.plans.text_report import risk_report
from bidsieve.queries.reports import export_upload_downloads
from bidsieve.schema import FIELDS, RESULT_TYPES
from bidsieve.sources import dataset
from tests.support import assert_same_rows, column, make_contract, table

HEADER = ",".join(FIELDS)


def read_csv_rows(*paths: Path) -> list[dict]:
    rows = []
    for path in sorted(paths):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_audit_quarantines_bad_files_and_scores_the_rest_as_one_market(spark, tmp_path):
    duplicate_csv = f"{HEADER}\nB,1,c,101,0,2023-01-01,1\nX,1,NA,9,0,2023-01-01,1\nC,2,c,101,0,01.01.2023,1"
    files = {
        "9.csv": f"note,{HEADER}\r\nx,A,1,c,101,0,2023-01-01,1\r\n",
        "10.csv": duplicate_csv,
        "100.csv": duplicate_csv,
        "with more bytes [é].csv": f"{duplicate_csv}\n",
        "2.csv": f'{HEADER}\nD,1,c,101,0,2023-01-01,1\n"open',
        "3.csv": HEADER.removeprefix("lot_id,"),
        "4.csv": "",
    }
    input_dir = tmp_path / "in box"
    output_dir = tmp_path / "audit"
    input_dir.mkdir()
    for name, text in files.items():
        (input_dir / name).write_bytes(text.encode())
    actual = audit_folder(
        spark,
        str(input_dir),
        str(output_dir),
        DEFAULTS.changed(input={"pool_unknown_customers": False}),
    )

    valid_rows = [
        make_contract(row_id, lot_id=lot, provider_bin=1 + (lot == "C"))
        for row_id, lot in enumerate("ABCBC")
    ]
    assert_same_rows(
        actual.select(*RESULT_TYPES),
        score_contracts(table(spark, valid_rows)).drop("row_id"),
    )
    assert [
        list(row.values())[:3]
        for row in read_csv_rows(*output_dir.glob("current/*.csv"))
    ] == [
        ["9", "1", "A"],
        ["10", "1", "B"],
        ["10", "3", "C"],
        ["", "1", "B"],
        ["", "3", "C"],
    ]
    quarantined = read_csv_rows(*output_dir.glob("set_aside/current/*.csv"))
    assert sorted(
        [Path(cell).name for cell in row.values()] for row in quarantined
    ) == [
        ["100.csv", "resent", "", "10.csv"],
        ["2.csv", "malformed", "", ""],
        ["3.csv", "missing_columns", "lot_id", ""],
        ["4.csv", "empty", "", ""],
    ]


def test_audit_of_empty_folder_returns_no_rows(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    assert audit_folder(spark, f"{tmp_path}/inbox", f"{tmp_path}/audit").count() == 0


def test_downloads_match_per_upload_scores(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "down loads"
    actual = export_upload_downloads(spark, odd_dir, str(output_dir))
    position = (
        F.row_number()
        .over(Window.partitionBy("upload_id").orderBy("row_id"))
        .cast("long")
    )
    scores = score_uploads(dataset.read_contract_uploads(spark, odd_dir)).withColumn(
        "position", position
    )

    value_cols = ["upload_id", "position", *RESULT_TYPES]
    rank_cols = [
        "upload_id",
        "position",
        "risk_rank",
        "risk_indicators",
    ]
    assert_same_rows(
        actual.select(*value_cols), scores.select(*value_cols), tolerance=0
    )
    assert_same_rows(
        actual.select(*rank_cols).dropna(),
        high_risk_contracts(scores, scope=UPLOAD_SCOPE).select(*rank_cols),
    )
    expected_lines = column(
        risk_report(scores.filter("upload_id = 2")), "line", "line_no"
    )
    actual_report = actual.filter("upload_id = 2").select("position", "report").dropna()
    assert actual_report.collect() == [
        (1, "".join(f"{line}\n" for line in expected_lines))
    ]

    (analysis_row,) = read_csv_rows(
        Path(downloads.get_download_path(str(output_dir), 4, downloads.FULL_ANALYSIS))
    )
    assert (
        list(analysis_row),
        analysis_row["lot_id"],
        analysis_row["order_method_id"],
    ) == (list(exports.ANALYSIS_TYPES), "L", "")
    empty_high_risk_file = Path(
        downloads.get_download_path(str(output_dir), 4, downloads.HIGH_RISK)
    )
    assert empty_high_risk_file.read_text() == ",".join(exports.HIGH_RISK_TYPES) + "\n"
    reasons = {
        int(row["upload_id"]): row["reason"]
        for row in read_csv_rows(*output_dir.glob("current/without_downloads/*.csv"))
    }
    assert sorted(reasons) == list(range(5, 12)) and "no valid contract" in reasons[8]

    (output_dir / "notes.txt").write_text("not a download")
    downloads.export_downloads(
        dataset.read_contract_uploads(spark, odd_dir).filter("upload_id > 4"),
        str(output_dir),
    )
    assert (
        downloads.read_downloads(spark, str(output_dir)).isEmpty()
        and (output_dir / "notes.txt").exists()
    )
