"""Test reports and exports of scored contracts."""

from __future__ import annotations

import csv
import random
from datetime import datetime
from pathlib import Path

import pytest

from bidsieve.jobs import exports
from bidsieve.plans import reports
from bidsieve.plans.text_report import risk_report
from bidsieve.queries import reports as report_queries
from bidsieve.schema import RESULT_TYPES
from tests.support import assert_same_rows, column, make_contract, day, table

SCORED_SCHEMA = "row_id bigint, " + ", ".join(
    f"{name} {data_type}" for name, data_type in RESULT_TYPES.items()
)


def make_scored_contract(
    row_id: int, risk_score: float, risk_level: str, **overrides
) -> dict:
    factors = {
        "price_anomaly": 0.6,
        "supplier_concentration": 0.5,
        "contract_splitting": 0.7,
        "low_competition": 0.0,
    }
    return (
        make_contract(row_id)
        | factors
        | {"risk_score": risk_score, "risk_level": risk_level}
        | overrides
    )


def read_csv_files(directory: str) -> list[list[list[str]]]:
    """Return the records of each CSV file in a directory, parsed independently of Spark."""
    records_by_file = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records_by_file.append(list(csv.reader(file)))
    return records_by_file


@pytest.fixture
def few(spark):
    """Return 16 scored contracts: one RED and 15 GREEN."""
    red_contract = make_scored_contract(
        0, 0.74, "RED", contract_sum=3_406_000.5, accept_date=day(40.5)
    )
    return table(
        spark,
        [
            red_contract,
            *(make_scored_contract(index, 0.02, "GREEN") for index in range(1, 16)),
        ],
        SCORED_SCHEMA,
    )


def test_text_report_matches_expected_output(few, tmp_path):
    output_dir = exports.export_report(
        few, str(tmp_path), datetime(2025, 6, 1, 9, 30, 0, 5)
    )
    (report_path,) = Path(output_dir).glob("*.txt")
    lines = [line for line in report_path.read_text().splitlines() if line.strip("=")]
    assert lines == [
        "PROCUREMENT RISK ANALYSIS REPORT",
        "Generated: 2025-06-01 09:30:00",
        "SUMMARY STATISTICS",
        "Total Contracts Analyzed: 16",
        "Date Range: 2023-01-01 00:00:00 to 2023-02-10 12:00:00",
        "RISK DISTRIBUTION",
        "High Risk (RED): 1 (6.2%)",
        "Medium Risk (YELLOW): 0 (0.0%)",
        "Low Risk (GREEN): 15 (93.8%)",
        "Average Risk Score: 0.065",
        "RISK FACTORS (Average Scores)",
        "Price Anomaly: 0.600",
        "Supplier Concentration: 0.500",
        "Contract Splitting: 0.700",
        "Low Competition: 0.000",
        "HIGH-RISK ANALYSIS",
        "Total High-Risk Contracts: 1",
        "Total Value at Risk: 3,406,000.50 KZT",
        "TOP 10 HIGHEST RISK CONTRACTS",
        "Lot L0: Risk=0.740 - 3,406,000 KZT",
        *(f"Lot L{index}: Risk=0.020 - 101 KZT" for index in range(1, 10)),
    ]


def test_dashboard_panels_contain_all_chart_data(few):
    panels = {}
    for panel, label, value in reports.dashboard_panels(few).collect():
        panels.setdefault(panel, {})[label] = value
    titles = [
        "Price Anomaly",
        "Supplier Concentration",
        "Contract Splitting",
        "Low Competition",
    ]
    monthly_defaults = {
        f"2023-0{month} {level}": 0
        for month in (1, 2)
        for level in ("GREEN", "YELLOW", "RED")
    }
    assert panels == {
        "overview": {"total_contracts": 16, "avg_risk_score": 0.065},
        "level_count": {"GREEN": 15, "YELLOW": 0, "RED": 1},
        "level_percent": {"GREEN": 93.75, "YELLOW": 0, "RED": 6.25},
        "histogram": dict.fromkeys(map(str, range(50)), 0) | {"1": 15, "37": 1},
        "factor_mean": dict(zip(titles, [0.6, 0.5, 0.7, 0])),
        "factor_prevalence": dict(zip(titles, [100, 0, 100, 0])),
        "monthly": monthly_defaults | {"2023-01 GREEN": 15, "2023-02 RED": 1},
    }


def test_histogram_bins_are_left_inclusive_and_last_bin_includes_max_score(spark):
    rows = [make_scored_contract(index, index / 1000, "GREEN") for index in range(1001)]
    histogram_df = reports.score_histogram(table(spark, rows, SCORED_SCHEMA))
    assert column(histogram_df, "contracts", "bin") == [20] * 49 + [21]


def test_high_risk_reports_are_empty_without_red_contracts(few, tmp_path):
    green_df = reports.filter_level(few, "GREEN")
    assert reports.factor_prevalence(green_df).isEmpty()
    assert reports.review_queue(green_df).isEmpty()
    assert (
        reports.dashboard_panels(green_df)
        .filter("panel = 'factor_prevalence'")
        .isEmpty()
    )
    assert read_csv_files(exports.export_high_risk(green_df, str(tmp_path))) == [
        [list(exports.HIGH_RISK_TYPES)]
    ]


def test_empty_input_produces_empty_reports_and_header_only_export(
    spark, few, tmp_path
):
    empty_df = reports.filter_level(few, "YELLOW")
    assert (
        reports.dashboard_panels(empty_df).isEmpty() and risk_report(empty_df).isEmpty()
    )
    assert read_csv_files(exports.export_analysis(empty_df, str(tmp_path))) == [
        [list(exports.ANALYSIS_TYPES)]
    ]
    assert exports.read_analysis(spark, str(tmp_path)).isEmpty()


def test_high_risk_export_keeps_top_fifty_and_breaks_ties_by_row_id(spark, tmp_path):
    rows = [
        make_scored_contract(index, 0.9 if index == 55 else 0.7, "RED")
        for index in reversed(range(60))
    ]
    scores = table(spark, rows, SCORED_SCHEMA).repartition(4)
    ((_, *records),) = read_csv_files(exports.export_high_risk(scores, str(tmp_path)))
    assert [record[0] for record in records] == [
        f"L{index}" for index in [55, *range(49)]
    ]
    assert records[0][-2:] == ["2023-01", "Price, Splitting"]


def test_export_round_trip_preserves_values_and_row_order(spark, tmp_path):
    texts = [
        "",
        " ",
        " 007 ",
        "nan",
        "null",
        '"',
        '""',
        '"a"b',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\n",
    ]
    texts += ["\\", '\\"', "#1", "\t", "\0", "\ufeffx", "Лот \U0001f600", "x" * 5000]
    amounts = [0.1 + 0.2, 1e7, 12_345_678.91, 1e-7, 1e22, 9_999_999.999999998, 2.0**53]
    rows = [
        make_scored_contract(
            index,
            0.5,
            "YELLOW",
            lot_id=text,
            customer_bin=text,
            contract_sum=amounts[index % len(amounts)],
            paid_sum=-amounts[index % len(amounts)],
            accept_date=datetime(2023, 3, 12, 2, 30, 0, index),
            order_method_id=None,
        )
        for index, text in enumerate(texts)
    ]
    scores = table(spark, rows, SCORED_SCHEMA).repartition(3)
    exports.write_scores(scores.limit(1), str(tmp_path))
    output_dir = exports.write_scores(scores, str(tmp_path))

    assert_same_rows(
        exports.read_scores(spark, str(tmp_path)), scores.drop("row_id"), tolerance=0
    )
    records = [
        record for _, *data_rows in read_csv_files(output_dir) for record in data_rows
    ]
    assert [record[0] for record in records] == texts
    assert [record[3] for record in records[1:3]] == ["10000000.0", "12345678.91"]


def test_export_round_trip_preserves_random_text_and_date_only_values(spark, tmp_path):
    rng = random.Random(9)
    tokens = ['"', ",", " ", "\t", "\\", "#", "a", "\0", "\n", "\r", "\r\n"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(3000)]
    rows = [
        make_scored_contract(index, 0.1, "GREEN", lot_id=text, customer_bin=text)
        for index, text in enumerate(texts)
    ]
    scores = table(spark, rows, SCORED_SCHEMA)
    output_dir = exports.write_scores(scores, str(tmp_path))
    assert_same_rows(exports.read_scores(spark, str(tmp_path)), scores.drop("row_id"))
    assert read_csv_files(output_dir)[0][1][5] == "2023-01-01"


def test_report_queries_match_published_scores(spark, data_dir, scores, side_by_side):
    def check_query(query, expected_df) -> None:
        assert_same_rows(query(spark, data_dir), expected_df, tolerance=0)

    with_month_df = scores.selectExpr(
        *RESULT_TYPES, "left(string(accept_date), 7) AS year_month"
    )
    cases = {
        "panels": (report_queries.dashboard_panels, reports.dashboard_panels(scores)),
        "high risk": (
            report_queries.export_high_risk,
            reports.high_risk_contracts(scores),
        ),
        "report": (report_queries.export_summary_report, risk_report(scores)),
        "full export": (report_queries.export_full_analysis, with_month_df),
    }
    side_by_side(check_query, cases)
