"""Tests for reading contracts from CSV files. All file contents are synthetic."""

from __future__ import annotations

import csv
import gzip
import random
from datetime import datetime

import pytest

from bidsieve.schema import FIELDS, MissingColumnsError
from bidsieve.sources import csv_files
from bidsieve.sources.csv_files import (
    CsvFiles,
    MalformedCsvError,
    load_contracts,
    read_contracts,
)
from bidsieve.sources.uploads import (
    check_uploads,
    read_uploads,
    upload_id_from_file_name,
)
from tests.support import assert_same_rows, column, spark_settings, table

HEADER = ",".join(FIELDS)


@pytest.fixture(params=["whole files", "small splits"])
def any_split(request, spark):
    """Run a test twice: with whole files, then with small input splits to simulate large files."""
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with spark_settings(spark, split_conf if request.param == "small splits" else {}):
        yield


def records(numbers: range) -> str:
    return "".join(f"L{number},1,c,{number}.5,0,2023-01-01,1\n" for number in numbers)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        f"\ufeff{HEADER}\r\n\r\nA,07,007,5,,05.01.2023,x\r\n".encode()
    )
    (tmp_path / "b [1].csv").write_text(
        "note,accept_date,LOT_ID,paid_sum,contract_sum,customer_bin,provider_bin,order_method_id,"
        'lot_id,lot_id\n"two\nlines, ""quoted""",2023-02-01,no,1,6," c ",2,3,"B\\",second\n'
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\nC,3,NA,7,2,2023-03-01\n".encode())
    )
    (tmp_path / "d.csv").write_text("")
    assert sorted(map(tuple, load_contracts(spark, str(tmp_path)).collect())) == [
        (1, "A", 7, "007", 5.0, 0.0, datetime(2023, 1, 5), None),
        (2, "B\\", 2, " c ", 6.0, 1.0, datetime(2023, 2, 1), 3),
        (3, "C", 3, "nan", 7.0, 2.0, datetime(2023, 3, 1), None),
    ]


def test_row_ids_are_sequential_across_files_and_splits(spark, tmp_path):
    single_file = tmp_path / "whole.csv"
    parts_dir = tmp_path / "parts"
    single_file.write_text(f"{HEADER}\n{records(range(1, 601))}")
    parts_dir.mkdir()
    for index, numbers in enumerate([range(1, 20), range(20, 500), range(500, 601)]):
        (parts_dir / f"{index}.csv").write_text(f"{HEADER}\n{records(numbers)}")
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        single_file_df, multi_file_df = (
            load_contracts(spark, str(path)) for path in (single_file, parts_dir)
        )
    assert column(single_file_df, "lot_id") == [
        f"L{number}" for number in range(1, 601)
    ]
    assert column(single_file_df, "row_id") == list(range(1, 601))
    assert_same_rows(multi_file_df, single_file_df)


@pytest.mark.parametrize("end", ["\n", "\r"])
def test_large_file_is_split_into_partitions(spark, tmp_path, end):
    path = tmp_path / "large.csv"
    lines = [
        f"{HEADER},n",
        *(f"{'L' * 1400},1,c,5,0,2023-01-01,1,{n}" for n in range(600)),
    ]
    path.write_text(end.join(lines), newline="")
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        df = read_contracts(spark, str(path), id_column="n")
        assert df.rdd.getNumPartitions() > 100
        assert column(df, "row_id") == list(range(600))


def test_quoted_line_breaks_are_preserved_across_splits(spark, tmp_path):
    path = tmp_path / "broken.csv"
    lots = [f"{number}\n1,c,5,0,2023-01-01,1\n" for number in range(300)]
    path.write_text(HEADER + "".join(f'\n"{lot}",1,c,5,0,2023-01-01,1' for lot in lots))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert column(load_contracts(spark, str(path)), "lot_id") == lots


@pytest.mark.parametrize(
    ("line_breaks", "record_end"),
    [
        ([], "\r\n"),
        *((["\n", "\r", "\r\n"], end) for end in ("\n", "\n\n", "\r\n", "\r")),
    ],
)
def test_random_values_round_trip(spark, tmp_path, line_breaks, record_end):
    rng = random.Random(8)
    tokens = ['"', ",", " ", "\t", "\\", "#", "a", "я", "\0", "null", *line_breaks]
    cells = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in FIELDS]
        for _ in range(2000)
    ]
    cells[700][3] = "".join(rng.choices(tokens, k=9000))
    for name, rows in [("a.csv", cells[:1500]), ("b.csv", cells[1500:])]:
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=record_end).writerows([FIELDS, *rows])
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        actual = sorted(read_contracts(spark, str(tmp_path)).collect())
    assert [row.row_id for row in actual] == list(range(1, 2001))
    assert [[cell or "" for cell in row[1:]] for row in actual] == cells


def test_unescaped_quotes_do_not_break_record_boundary_detection(spark, tmp_path):
    path = tmp_path / "inches.csv"
    path.write_text(
        HEADER
        + '\n12" pipe,1,c,5,0,2023-01-01,1\n"two\nlines",1,5" c,5,0,2023-01-01,1' * 99
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert (
            column(load_contracts(spark, str(path)), "lot_id")
            == ['12" pipe', "two\nlines"] * 99
        )


def test_mixed_line_endings_preserve_all_records(spark, tmp_path, any_split):
    lots = [
        f"L\r\n\r{number}\n" if number % 100 == 7 else f"L{number}"
        for number in range(900)
    ]
    line_endings = (
        ["\r\n"] * 300 + ["\n"] * 200 + ["\r"] * 100 + ["\n", "\r", "\r\n"] * 100
    )
    cells = (f'"{lot}"' if "\n" in lot else lot for lot in lots)
    body = "".join(
        f"{cell},1,c,5,0,2023-01-01,1{end}" for cell, end in zip(cells, line_endings)
    )
    (tmp_path / "joined.csv").write_text(f"{HEADER}\r\n{body}", newline="")
    assert column(load_contracts(spark, str(tmp_path)), "lot_id") == lots


@pytest.mark.parametrize(
    ("line", "fault"),
    [
        ('"open,1,c,5,0,2023-01-01,1', "quote"),
        ("L,1,c,1,250,000,0,2023-01-01,1", "record longer"),
    ],
)
def test_malformed_file_raises_error_with_file_name(
    spark, tmp_path, any_split, line, fault
):
    (tmp_path / "good.csv").write_text(f"{HEADER}\n{records(range(3))}")
    (tmp_path / "poor.csv").write_text(
        f"{HEADER}\n{records(range(10))}{line}\n{records(range(500))}"
    )
    with pytest.raises(MalformedCsvError, match=f"poor.csv has a {fault}"):
        load_contracts(spark, str(tmp_path))


def test_file_and_upload_readers_match_on_random_input(spark, tmp_path, any_split):
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "a",
        "я",
        " ",
        "\\",
        '"Alpha" LLP',
        "x" * 40,
    ]
    headers = [HEADER] * 5 + [
        f'\ufeff\n\n{HEADER},"two\nlines"',
        f'{HEADER},"open',
        "lot_id",
        "",
    ]
    texts = [
        f"{rng.choice(headers)}\n"
        + "".join(rng.choices(tokens, k=rng.choice([0, 9, 60, 1500])))
        for _ in range(60)
    ]
    for upload_id, text in enumerate(texts):
        (tmp_path / f"{upload_id}.csv").write_bytes(text.encode())
    uploads = table(spark, enumerate(texts), "upload_id bigint, csv_text string")

    files = CsvFiles.read(spark, str(tmp_path))
    checks = files.checks.select("*", upload_id_from_file_name())
    expected = check_uploads(uploads)
    assert_same_rows(checks.select(*expected.columns), expected)
    assert_same_rows(files.cells(checks, "upload_id"), read_uploads(uploads))
    assert set(column(checks, "status", "upload_id")) == {
        "ok",
        "empty",
        "malformed",
        "missing_columns",
    }


def test_missing_columns_raise_before_records_are_read(spark, tmp_path, monkeypatch):
    (tmp_path / "poor.csv").write_text(f"lot_id\n{records(range(3))}")
    monkeypatch.delattr(csv_files, "read_records")
    with pytest.raises(MissingColumnsError, match="poor.csv"):
        read_contracts(spark, str(tmp_path))


def test_invalid_records_leave_gaps_in_row_ids(spark, tmp_path):
    path = tmp_path / "gaps.csv"
    path.write_text(
        f"{HEADER}\n{records(range(1))}bad,1,c,0,0,2023-01-01,1\n{records(range(1))}"
    )
    assert column(read_contracts(spark, str(path)), "contract_sum") == [
        "0.5",
        "0",
        "0.5",
    ]
    assert column(load_contracts(spark, str(path)), "row_id") == [1, 3]


@pytest.mark.parametrize(
    ("text", "missing"),
    [
        (
            HEADER.replace("lot_id", "Lot_id").replace("paid", " paid"),
            ("lot_id", "paid_sum"),
        ),
        (HEADER.replace(",", ";"), FIELDS),
        (f"a,b\n{HEADER}", FIELDS),
    ],
)
def test_file_missing_required_columns_raises(spark, tmp_path, text, missing):
    (tmp_path / "good.csv").write_text(f"{HEADER}\n{records(range(3))}")
    (tmp_path / "poor.csv").write_text(text)
    with pytest.raises(MissingColumnsError, match="poor.csv") as exc_info:
        read_contracts(spark, str(tmp_path))
    assert exc_info.value.missing == missing


def test_header_only_file_returns_no_rows_and_empty_file_raises(spark, tmp_path):
    (tmp_path / "header.csv").write_text(HEADER)
    (tmp_path / "empty.csv").write_text("")
    assert load_contracts(spark, str(tmp_path / "header.csv")).count() == 0
    with pytest.raises(MissingColumnsError):
        load_contracts(spark, str(tmp_path / "empty.csv"))
