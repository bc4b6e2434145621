"""Generate a complete edge-case dataset. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime

from pyspark.sql import SparkSession

from bidsieve.schema import FIELDS
from bidsieve.sources import dataset
from tests.support import make_contract, day, generate_random_contracts, table

NAN, INF = float("nan"), float("inf")

_EDGE_CASE_VALUES = {
    "lot_id": [
        None,
        "",
        "nan",
        " 7",
        "7 ",
        "007",
        'a,"b"',
        "two\nlines",
        "Лот",
        "twin",
        "twin",
    ],
    "provider_bin": [None, 0, -5, 2**63 - 1],
    "customer_bin": [
        None,
        "",
        "nan",
        "HOT",
        "hot ",
        "1",
        "a:b",
        "é",
        "\U0001f600",
        "\uffff",
    ],
    "contract_sum": [None, NAN, INF, -INF, 0.0, -1.0, 0.01, 1e12],
    "paid_sum": [None, NAN, INF, -5.0],
    # The third value falls in a daylight saving time gap in the test time zone.
    "accept_date": [
        None,
        datetime(1969, 12, 31, 23),
        datetime(2023, 3, 12, 2, 30),
        datetime(2099, 12, 31),
    ],
    "order_method_id": [None, 0, -1, 2**40],
}

_EDGE_CASE_CELLS = [
    None,
    "",
    "NA",
    "#N/A",
    " 12 ",
    "7.0",
    "1.5",
    "1e3",
    "inf",
    "1,000",
    "12d",
    "31.02.2023",
]


def generate_edge_case_contracts(count: int, seed: int) -> list[dict]:
    """Generate typed contracts with edge-case values, duplicates and a burst that triggers most rules."""
    rng = random.Random(seed)
    rows = generate_random_contracts(count, seed)
    for row in rng.sample(rows, count // 3):
        field = rng.choice(FIELDS)
        row[field] = rng.choice(_EDGE_CASE_VALUES[field])
    duplicates = [
        row | {"row_id": 20 * count + index} for index, row in enumerate(rows[:5] * 4)
    ]
    burst = [
        make_contract(
            30 * count + index,
            provider_bin=900 + (index == 0),
            customer_bin="loyal",
            contract_sum=480_000.0 + 1000 * index,
            accept_date=day(index % 2 * 400 + index),
            order_method_id=9,
        )
        for index in range(60)
    ]
    return rows + duplicates + burst


def _to_raw_rows(rows: list[dict], rng: random.Random) -> list[dict]:
    def to_raw_cell(value) -> str | None:
        if rng.random() < 0.03:
            return rng.choice(_EDGE_CASE_CELLS)
        if isinstance(value, datetime):
            return value.strftime(
                rng.choice(["%Y-%m-%d", "%d.%m.%Y", "%Y-%m-%dT%H:%M:%S"])
            )
        return None if value is None else str(value)

    return [row | {name: to_raw_cell(row[name]) for name in FIELDS} for row in rows]


def _to_csv_text(rows: list[dict], rng: random.Random) -> str:
    buffer = io.StringIO()
    columns = rng.sample([*FIELDS, "row_id"], len(FIELDS) + 1)
    writer = csv.DictWriter(
        buffer, columns, lineterminator=rng.choice(["\n", "\r\n", "\r"])
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def _generate_uploads(rng: random.Random) -> list[tuple]:
    header = ",".join(FIELDS)
    valid_csvs = [
        _to_csv_text(_to_raw_rows(generate_edge_case_contracts(size, size), rng), rng)
        for size in (15, 40, 150)
    ]
    single_row_csv = f"\ufeff{header}\nL,1,c,5,0,2023-01-01"
    invalid_csvs = [
        None,
        "",
        "\n\n",
        header,
        "a;b\n1;2",
        f'{header}\n"open',
        f"{header}\n1,2,3,4,5,6,7,8",
    ]
    return [
        (index, "a.csv", day(0), text)
        for index, text in enumerate(
            [*valid_csvs, valid_csvs[0], single_row_csv, *invalid_csvs]
        )
    ]


def _generate_corrections(register: list[dict], rng: random.Random) -> list[dict]:
    target_row_ids = [row["row_id"] for row in rng.sample(register, 30)] + [
        10**9,
        10**9 + 1,
    ]
    rows = [
        row
        | {
            "correction_id": index,
            "row_id": rng.choice(target_row_ids),
            "issued_at": day(rng.randint(0, 2)),
            "withdrawn": rng.random() < 0.3,
        }
        for index, row in enumerate(generate_edge_case_contracts(60, 3)[:80])
    ]
    return rows + rows[:10]


def write_edge_case_data(
    spark: SparkSession, output_dir: str, empty: bool = False
) -> None:
    """Write all six tables to ``output_dir``. If ``empty`` is true, only the settings tables have rows."""
    rng = random.Random(1)
    register = [
        row | {"received_at": day(rng.randint(0, 600))}
        for row in generate_edge_case_contracts(450, 1)
    ]
    weights = [
        (1, 0.25, 0.3, 0.2, 0.25),
        (2, 0.0, 3.0, 1.0, 2.0),
        (3, 0.0, 0.0, 0.0, 0.0),
    ]
    weights += [
        (4 + index, invalid_weight, 1.0, 1.0, 1.0)
        for index, invalid_weight in enumerate([None, NAN, INF, -0.1])
    ]
    thresholds = [
        (1, None, None, None),
        (2, NAN, 1, NAN),
        (3, -1.0, -3, INF),
        (4, 0.9, 30, 0.0),
    ]
    tables = {
        "contract_register": (register, dataset.REGISTER_SCHEMA),
        "contract_export": (
            _to_raw_rows(generate_edge_case_contracts(300, 2), rng),
            dataset.EXPORT_SCHEMA,
        ),
        "contract_uploads": (_generate_uploads(rng), dataset.UPLOADS_SCHEMA),
        "contract_corrections": (
            _generate_corrections(register, rng),
            dataset.CORRECTIONS_SCHEMA,
        ),
        "weight_settings": (weights, dataset.WEIGHT_SETTINGS_SCHEMA),
        "threshold_settings": (thresholds, dataset.THRESHOLD_SETTINGS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        output_rows = [] if empty and name.startswith("contract") else rows
        table(spark, output_rows, schema).coalesce(3).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
