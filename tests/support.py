"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bidsieve.schema import FIELD_TYPES
from bidsieve.session import (
    DENSE_PAIR_ROWS,
    HOT_KEY_ROWS,
    TINY_TABLE_BYTES,
    create_local_dataframe,
)

START = datetime(2023, 1, 1)
CONTRACT_SCHEMA = "row_id bigint, " + ", ".join(
    f"{name} {dtype}" for name, dtype in FIELD_TYPES.items()
)

# Forces small inputs to use the query plans intended for large, skewed data.
LARGE_INPUT_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    TINY_TABLE_BYTES.key: "-1",
    HOT_KEY_ROWS.key: "20",
    DENSE_PAIR_ROWS.key: "10",
}


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after 2023-01-01."""
    return START + timedelta(days=offset)


def make_contract(row_id: int, **overrides) -> dict:
    """Build a valid contract record with optional field overrides."""
    defaults = {
        "row_id": row_id,
        "lot_id": f"L{row_id}",
        "provider_bin": 1,
        "customer_bin": "c",
        "contract_sum": 101.0,
        "paid_sum": 0.0,
        "accept_date": START,
        "order_method_id": 1,
    }
    return defaults | overrides


def generate_random_contracts(count: int, seed: int = 0) -> list[dict]:
    """Generate valid contracts that include ties, round amounts and null order methods.

    The data is skewed: one provider-customer pair accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    rows = []
    for row_id in rng.sample(range(-count, 10 * count), count):
        is_hot_key = rng.random() < 1 / 3
        amount = rng.choice(
            [round(rng.lognormvariate(11, 1.5), 2), rng.randint(1, 40) * 1000.0]
        )
        rows.append(
            make_contract(
                row_id,
                provider_bin=1 if is_hot_key else rng.randint(1, count // 12 + 1),
                customer_bin=(
                    "hot" if is_hot_key else f"c{rng.randint(1, count // 15 + 1)}"
                ),
                contract_sum=amount,
                paid_sum=amount * rng.choice([0, 1, rng.random()]),
                accept_date=day(
                    rng.randint(0, 500) + rng.choice([0, 0, 0.25, rng.random()])
                ),
                order_method_id=rng.choice([1, 1, 1, 2, 3, 6, 7, None]),
            )
        )
    return rows


def table(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str = CONTRACT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the given rows, using the contract schema by default."""
    struct_type = StructType.fromDDL(schema)
    values = [
        tuple(map(row.get, struct_type.names)) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_local_dataframe(spark, values, struct_type)


def column(df: DataFrame, name: str, order_by: str = "row_id") -> list:
    """Collect a column's values, sorted by the `order_by` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values may differ by the relative `tolerance`.
    """
    left, right = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert left.column_names == right.column_names
    assert left.schema.types == right.schema.types
    assert left.num_rows == right.num_rows
    fields_floats_last = sorted(
        left.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    left = left.sort_by(sort_keys)
    right = right.sort_by(sort_keys)
    for field in left.schema:
        actual_col = left[field.name]
        expected_col = right[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance / 1000,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
