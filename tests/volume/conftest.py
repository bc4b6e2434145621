"""Fixtures for testing how much data a job writes and shuffles."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import make_contract, day, table


@pytest.fixture
def written(monkeypatch) -> list[pa.Table]:
    """Capture every Parquet table written during the test."""
    tables = []
    write_parquet = DataFrameWriter.parquet

    def write_and_capture(writer: DataFrameWriter, path: str) -> None:
        write_parquet(writer, path)
        tables.append(pq.read_table(path))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture)
    return tables


@pytest.fixture
def grid(spark) -> DataFrame:
    """Build 144 synthetic contracts, one for each combination of 12 customers and 12 providers."""
    rows = [
        make_contract(
            n,
            customer_bin=f"c{n // 12}",
            provider_bin=n % 12,
            contract_sum=n + 0.5,
            accept_date=day(n),
        )
        for n in range(144)
    ]
    return table(spark, rows)
