"""Each streaming job matches the batch result despite out-of-order input and a mid-batch failure."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from bidsieve.cli import STREAMING_JOBS
from bidsieve.queries import corrections_sql, scores, scores_sql, validation_sql
from bidsieve.sources import dataset
from bidsieve.sources.tables import Table
from bidsieve.streaming import intake, monitors, tables_sql
from bidsieve.streaming.job import StreamJob
from tests.support import (
    assert_same_rows,
    column,
    make_contract,
    day,
    generate_random_contracts,
    run_sql,
    table,
)


def write_to_inbox(job: StreamJob, df: DataFrame, files: int = 1) -> None:
    df.repartition(files).write.mode("append").parquet(f"{job.path}/inbox")


def process_inbox(job: StreamJob) -> None:
    job.start(job.read_inbox(f"{job.path}/inbox", files_per_batch=1)).awaitTermination()


def run_with_injected_failure(job: StreamJob, df: DataFrame) -> None:
    """Run three random micro-batches, failing after the second one's first write and then restarting."""

    class FailingJob(type(job)):
        def steps(self):
            (target, write), *remaining_steps = super().steps()

            def write_then_fail(batch_df: DataFrame, batch_id: int) -> None:
                write(batch_df, batch_id)
                if batch_id == 1:
                    raise InterruptedError("stopped for the test")

            return [(target, write_then_fail), *remaining_steps]

    write_to_inbox(job, df, files=3)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        process_inbox(FailingJob(job.spark, job.path))
    process_inbox(job)


def check_validation(job: intake.ValidateExport, folder: str) -> None:
    run_with_injected_failure(job, dataset.read_contract_export(job.spark, folder))
    expected_rejected = run_sql(validation_sql.REJECTED_ROWS, folder)
    assert_same_rows(
        job.clean.read(), run_sql(validation_sql.VALID_EXPORT_ROWS, folder)
    )
    assert_same_rows(
        job.quarantine.read().select(expected_rejected.column_names), expected_rejected
    )


def check_upload_inbox(job: intake.UploadInbox, folder: str) -> None:
    run_with_injected_failure(job, dataset.read_contract_uploads(job.spark, folder))
    expected = run_sql(scores_sql.SCORE_UPLOADS_RULES, folder)
    scores_df = job.scores.read().withColumnRenamed("row_id", "record_no")
    assert_same_rows(scores_df.select(expected.column_names), expected)
    assert_same_rows(
        job.outcomes.read().drop("error"), run_sql(tables_sql.UPLOAD_OUTCOMES, folder)
    )


def check_corrections(job: intake.ApplyCorrections, folder: str) -> None:
    job.set_baseline(dataset.register(job.spark, folder))
    run_with_injected_failure(job, dataset.read_corrections(job.spark, folder))
    assert_same_rows(
        job.register.read(), run_sql(corrections_sql.CORRECTED_REGISTER, folder)
    )


def check_months(job: monitors.MonthlyMethodMonitor, folder: str) -> None:
    run_with_injected_failure(job, dataset.register(job.spark, folder))
    assert_same_rows(job.months.read(), run_sql(tables_sql.METHOD_MONTHS, folder))


def check_watchlist(job: monitors.PairConcentrationMonitor, folder: str) -> None:
    run_with_injected_failure(job, dataset.register(job.spark, folder))
    assert_same_rows(
        job.watchlist.read(), run_sql(tables_sql.CONCENTRATION_WATCHLIST, folder)
    )


def check_alerts(job: monitors.ContractSplittingMonitor, folder: str) -> None:
    run_with_injected_failure(job, dataset.register(job.spark, folder))
    assert_same_rows(job.alerts.read(), run_sql(tables_sql.SPLITTING_ALERTS, folder))


def check_screen_keeps_its_first_baseline(
    job: monitors.PriceScreeningMonitor, folder: str
) -> None:
    register_df = dataset.register(job.spark, folder)
    job.set_baseline(register_df.filter(dataset.received_before()))
    job.set_baseline(register_df)
    run_with_injected_failure(job, register_df)
    assert_same_rows(job.screened.read(), run_sql(tables_sql.PRICE_SCREEN, folder))


def check_rescoring(job: monitors.RiskScoreMonitor, folder: str) -> None:
    run_with_injected_failure(job, dataset.register(job.spark, folder))
    assert_same_rows(
        job.scores.read(), scores.score_contracts(job.spark, folder), tolerance=0
    )


def test_all_streaming_jobs_recover_from_failure(
    spark, odd_dir, tmp_path, side_by_side
):
    checks = {
        intake.ValidateExport: check_validation,
        intake.UploadInbox: check_upload_inbox,
        intake.ApplyCorrections: check_corrections,
        monitors.MonthlyMethodMonitor: check_months,
        monitors.PairConcentrationMonitor: check_watchlist,
        monitors.ContractSplittingMonitor: check_alerts,
        monitors.PriceScreeningMonitor: check_screen_keeps_its_first_baseline,
        monitors.RiskScoreMonitor: check_rescoring,
    }
    jobs = {
        name: (job_class(spark, str(tmp_path / name)),)
        for name, job_class in STREAMING_JOBS.items()
    }
    side_by_side(lambda job: checks[type(job)](job, odd_dir), jobs)


def test_price_screen_flags_nothing_against_an_empty_baseline(spark, tmp_path):
    job = monitors.PriceScreeningMonitor(spark, str(tmp_path))
    job.set_baseline(table(spark, []))
    write_to_inbox(job, table(spark, [make_contract(1)]))
    process_inbox(job)
    assert job.screened.read().collect() == [(1, False, False, False, 0.0)]


def test_late_arriving_contract_retracts_alerts(spark, tmp_path):
    job = monitors.ContractSplittingMonitor(spark, str(tmp_path))
    write_to_inbox(
        job,
        table(
            spark, [make_contract(week, accept_date=day(7 * week)) for week in range(5)]
        ),
    )
    process_inbox(job)
    assert column(job.alerts.read(), "contract_splitting") == [0.625] * 5
    write_to_inbox(
        job,
        table(spark, [make_contract(9, accept_date=day(-20), contract_sum=1e6 + 1)]),
    )
    process_inbox(job)
    assert column(job.alerts.read(), "row_id") == [2, 3, 4]


def test_pair_is_removed_from_watchlist_when_concentration_drops(spark, tmp_path):
    job = monitors.PairConcentrationMonitor(spark, str(tmp_path))
    for provider, expected_count in [(1, 1), (2, 0)]:
        write_to_inbox(
            job, table(spark, [make_contract(provider, provider_bin=provider)])
        )
        process_inbox(job)
        assert job.watchlist.read().count() == expected_count


@pytest.mark.parametrize(
    "kind",
    [
        monitors.ContractSplittingMonitor,
        monitors.PairConcentrationMonitor,
        monitors.MonthlyMethodMonitor,
    ],
)
def test_single_contract_batch_scans_only_one_bucket(
    spark, tmp_path, monkeypatch, kind
):
    def scan_and_record_files(source_table: Table, *args) -> DataFrame:
        df = original_scan(source_table, *args)
        scanned_files.extend(df.inputFiles())
        return df

    job = kind(spark, str(tmp_path))
    scanned_files = []
    original_scan = Table._scan
    write_to_inbox(job, table(spark, generate_random_contracts(300)))
    process_inbox(job)
    monkeypatch.setattr(Table, "_scan", scan_and_record_files)
    write_to_inbox(job, table(spark, [make_contract(10**6, customer_bin="hot")]))
    process_inbox(job)
    assert len({folder.name for folder in tmp_path.rglob("bucket=*")}) > 5
    assert len(set(re.findall(r"bucket=\d+", " ".join(scanned_files)))) == 1
