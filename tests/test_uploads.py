"""Tests for validating, parsing and scoring uploaded files. All file contents are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest

from bidsieve.jobs.uploads import (
    UPLOAD_SCOPE,
    analyze_uploads,
    score_uploads,
    read_upload_scores,
)
from bidsieve.plans import reports
from bidsieve.plans.scoring import score_contracts
from bidsieve.plans.text_report import risk_report
from bidsieve.queries import reports as report_queries
from bidsieve.schema import FIELDS
from bidsieve.sources import dataset
from bidsieve.sources.uploads import (
    check_uploads,
    read_files_as_uploads,
    load_uploads,
    read_uploads,
)
from tests.support import assert_same_rows, column, table

HEADER = ",".join(FIELDS)
LARGEST_UPLOAD_FILTER = "upload_id = 2"


def make_uploads_df(spark, csv_texts):
    return table(spark, enumerate(csv_texts), "upload_id bigint, csv_text string")


def read_with_csv_module(text: str) -> list[tuple] | None:
    """Parse CSV text with the standard library and return its records, or None if it is malformed."""
    *rows, last_row = csv.reader(io.StringIO(text + "\nEND", newline=""))
    records = [row for row in rows[1:] if row]
    if last_row != ["END"] or any(len(row) > len(FIELDS) for row in records):
        return None
    return [
        tuple(cell or None for cell in row + [""] * (len(FIELDS) - len(row)))
        for row in records
    ]


def test_csv_parsing_matches_standard_library_on_random_input(spark):
    rng = random.Random(5)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r",
        "\r\n",
        "a",
        "я",
        " ",
        "\\",
        "\x85",
        "NA",
    ]
    csv_texts = [
        f"{HEADER}\n" + "".join(rng.choices(tokens, k=rng.randint(0, 30)))
        for _ in range(3000)
    ]
    expected = dict(enumerate(map(read_with_csv_module, csv_texts)))
    uploads_df = make_uploads_df(spark, csv_texts)

    expected_statuses = [
        "malformed" if records is None else "ok" for records in expected.values()
    ]
    assert column(check_uploads(uploads_df), "status", "upload_id") == expected_statuses
    assert sorted(map(tuple, read_uploads(uploads_df).collect())) == [
        (upload_id, record_no, *cells)
        for upload_id, records in expected.items()
        for record_no, cells in enumerate(records or [], 1)
    ]


def test_first_matching_status_takes_precedence(spark):
    quoted_header = ",".join(f'"{name}"' for name in FIELDS)
    expected_by_text = {
        None: ("empty", None, None),
        "\ufeff\r\n\n": ("empty", None, None),
        " ": ("missing_columns", HEADER, None),
        'customer_bin,Lot_id,paid_sum,accept_date,contract_sum,provider_bin \n"open': (
            "missing_columns",
            "lot_id,provider_bin,order_method_id",
            None,
        ),
        f'{HEADER},"open': ("malformed", None, None),
        f"{HEADER}\n,,,,,,,": ("malformed", None, None),
        f"\ufeff\n{quoted_header}": ("ok", None, 0),
        f'{HEADER}\n""\n \n\n': ("ok", None, 2),
    }
    results = sorted(check_uploads(make_uploads_df(spark, expected_by_text)).collect())
    assert [tuple(result[1:]) for result in results] == list(expected_by_text.values())


def test_uses_first_duplicate_column_and_does_not_truncate_long_cells(spark):
    lot_id = 'x"\n' * 200_000
    text = f'extra,{HEADER},lot_id\n0,"{lot_id.replace('"', '""')}",1,c,5,0,2023-01-01,1,second'
    assert column(
        read_uploads(make_uploads_df(spark, [text])), "lot_id", "record_no"
    ) == [lot_id]


def test_reads_directory_of_files_as_uploads(spark, tmp_path):
    (tmp_path / "good.csv").write_text(f"{HEADER}\nL,1,c,5,0,2023-01-01,1")
    (tmp_path / "binary.csv").write_bytes(b"\xff\xfe\x00")
    (tmp_path / "nothing.csv").write_bytes(b"")
    uploads_df = read_files_as_uploads(spark, str(tmp_path))
    checks_df = uploads_df.join(check_uploads(uploads_df), "upload_id")
    assert column(checks_df, "status", "file_name") == [
        "missing_columns",
        "ok",
        "empty",
    ]


@pytest.fixture(scope="module")
def largest_alone(spark, odd_dir):
    """Score the largest upload in the edge-case dataset in isolation."""
    records_df = load_uploads(
        dataset.read_contract_uploads(spark, odd_dir).filter(LARGEST_UPLOAD_FILTER)
    )
    return score_contracts(records_df.drop("upload_id"))


def test_upload_scores_are_independent_of_other_uploads(
    spark, odd_dir, largest_alone, any_plan
):
    scores_df = score_uploads(dataset.read_contract_uploads(spark, odd_dir))
    assert_same_rows(
        scores_df.filter(LARGEST_UPLOAD_FILTER).drop(*UPLOAD_SCOPE),
        largest_alone,
        tolerance=0,
    )


def test_upload_reports_are_independent_of_other_uploads(
    spark, odd_dir, largest_alone, side_by_side
):
    def check_report(query, build_report) -> None:
        actual_df = (
            query(spark, odd_dir).filter(LARGEST_UPLOAD_FILTER).drop("upload_id")
        )
        expected_df = build_report(largest_alone).withColumnRenamed(
            "row_id", "record_no"
        )
        assert not expected_df.isEmpty()
        assert_same_rows(actual_df, expected_df.select(*actual_df.columns))

    cases = {
        "panels": (report_queries.upload_dashboard_panels, reports.dashboard_panels),
        "high risk": (
            report_queries.upload_high_risk_contracts,
            reports.high_risk_contracts,
        ),
        "report": (report_queries.upload_summary_reports, risk_report),
    }
    side_by_side(check_report, cases)


def test_analyze_uploads_reports_every_file_and_writes_scores(spark, odd_dir, tmp_path):
    uploads_df = dataset.read_contract_uploads(spark, odd_dir)
    outcomes = sorted(analyze_uploads(uploads_df, str(tmp_path)).collect())
    first, _, _, duplicate_of_first, single_contract, *unusable = outcomes

    assert len(outcomes) == uploads_df.count()
    assert first[1:] == duplicate_of_first[1:]
    assert (
        first.red_contracts + first.yellow_contracts + first.green_contracts
        == first.valid_contracts
    )
    assert (
        read_upload_scores(spark, str(tmp_path), first.upload_id).count()
        == first.valid_contracts
    )
    assert (
        single_contract.avg_price_anomaly,
        single_contract.avg_supplier_concentration,
    ) == (0.5, 1.0)
    for outcome in unusable:
        assert (
            outcome.valid_contracts,
            outcome.first_date,
            outcome.avg_risk_score,
        ) == (0, None, None)
        assert (outcome.status == "ok") == (outcome.error is None)
        assert outcome.error is None or all(name in outcome.error for name in FIELDS)
