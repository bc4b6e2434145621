"""The rescoring stream stores a single compressed copy of each micro-batch."""

from __future__ import annotations

import pyarrow.parquet as pq

from bidsieve.streaming.monitors import RiskScoreMonitor
from tests.support import assert_same_rows


def test_batch_is_written_only_to_history_table(
    spark, grid, written, tmp_path, monkeypatch
):
    monkeypatch.setattr(RiskScoreMonitor, "_refresh", lambda *_: None)
    job = RiskScoreMonitor(spark, str(tmp_path))
    job.take_batch(grid, 0)
    job.take_batch(grid, 0)
    assert len(written) == 1
    assert_same_rows(job.history.read(), grid)
    assert (
        pq.read_metadata(next(tmp_path.rglob("*.parquet")))
        .row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )
