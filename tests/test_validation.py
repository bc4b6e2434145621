"""Tests for cell parsing and row validation. The malformed values are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bidsieve.functions.parsing import (
    parse_date,
    parse_number,
    parse_text,
    parse_whole_number,
)
from bidsieve.operators.cleaning import (
    clean_contracts,
    rejected_contracts,
    validate_contracts,
)
from bidsieve.schema import MissingColumnsError
from bidsieve.sources import dataset
from tests.support import assert_same_rows, column, make_contract, spark_settings, table

PARSER_CASES = {
    parse_whole_number: {
        "0987654321": 987654321,
        " 7 ": 7,
        "+7": 7,
        "-7.": -7,
        "123.000": 123,
        "7.49030431740E+10": 74903043174,
        "1200e-2": 12,
        ".5e1": 5,
        "0e999": 0,
        "-0.0": 0,
        "0" * 50 + "1": 1,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    | dict.fromkeys(
        ["9223372036854775808", "1.5", "1e-1", "7." + "0" * 40 + "1", "1e400"]
    )
    | dict.fromkeys(
        ["1e99999999999", "", ".", "abc", "0x1F", "1 2", "\t7", "7\n", "٧", None]
    ),
    parse_number: {
        "12": 12.0,
        " -5.5 ": -5.5,
        "+.5": 0.5,
        "5.": 5.0,
        "2.42E+05": 242000.0,
    }
    | dict.fromkeys(
        ["NaN", "inf", "Infinity", "1e999", "12d", "12f", "1,000", "1\xa0000", "0x1p3"]
    )
    | dict.fromkeys(["5 KZT", "-", "e5", "5\n", "", None]),
    parse_date: {
        "2023-01-05": datetime(2023, 1, 5),
        " 05.01.2023 ": datetime(2023, 1, 5),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        "29.02.2024T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "1678-01-01": datetime(1678, 1, 1),
        "31.12.2261": datetime(2261, 12, 31),
    }
    | dict.fromkeys(
        ["31.02.2023", "2023-13-01", "1677-12-31", "2262-01-01", "5.1.2023", "2023"]
    )
    | dict.fromkeys(
        ["17/08/2022", "2023-01-05 24:00:00", "2023-01-05 10:00", "2023-01-05\n"]
    )
    | dict.fromkeys(["2023-01-05T10:00:00Z", "2023-01-05 10:00:60", "", None]),
    parse_text: {
        text: text for text in ["007", " NA", "na", "NONE", " ", "123.0", "Лот"]
    }
    | dict.fromkeys(["", "NA", "#N/A N/A", "<NA>", "null", "-1.#QNAN", None]),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", PARSER_CASES)
def test_parsers_return_parsed_value_or_null(spark, parse, ansi):
    cells_df = table(
        spark, [(text,) for text in PARSER_CASES[parse]], "cell string"
    ).repartition(2)
    with spark_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(cells_df.select("cell", parse(F.col("cell"))).collect())
            == PARSER_CASES[parse]
        )


def test_cleaning_requires_provider_date_and_positive_finite_amount(spark):
    invalid_amounts = [None, float("nan"), float("inf"), 0.0, -1.0]
    rows = [
        make_contract(index, contract_sum=amount)
        for index, amount in enumerate(invalid_amounts)
    ]
    rows += [make_contract(10, provider_bin=None), make_contract(11, accept_date=None)]
    rows += [
        make_contract(20, lot_id="same"),
        make_contract(21, lot_id="same", order_method_id=None),
    ]
    assert column(clean_contracts(table(spark, rows)), "row_id") == [20, 21]


def test_cleaning_fills_missing_values_and_preserves_others(spark):
    rows = [
        make_contract(1, lot_id=None, customer_bin=None, paid_sum=None),
        make_contract(2, lot_id="", customer_bin="NA", paid_sum=float("nan")),
        make_contract(3, customer_bin=" 07", paid_sum=-5.0),
    ]
    cleaned_df = clean_contracts(table(spark, rows))
    assert column(cleaned_df, "lot_id") == ["nan", "", "L3"]
    assert column(cleaned_df, "customer_bin") == ["nan", "NA", " 07"]
    assert column(cleaned_df, "paid_sum") == [0, 0, -5]
    assert_same_rows(clean_contracts(cleaned_df), cleaned_df)
    assert column(
        clean_contracts(cleaned_df, pool_unknown_customers=False), "row_id"
    ) == [2, 3]


@pytest.mark.parametrize(
    "step", [clean_contracts, validate_contracts, rejected_contracts]
)
def test_error_lists_all_missing_columns(spark, step):
    with pytest.raises(MissingColumnsError, match="lot_id, paid_sum"):
        step(table(spark, []).drop("paid_sum", "lot_id"))


def test_each_raw_row_is_either_valid_or_rejected(spark, odd_dir):
    raw_df = dataset.read_contract_export(spark, odd_dir)
    valid_ids, rejected_ids = (
        column(step(raw_df), "row_id")
        for step in (validate_contracts, rejected_contracts)
    )
    assert valid_ids and rejected_ids
    assert sorted(valid_ids + rejected_ids) == column(raw_df, "row_id")
