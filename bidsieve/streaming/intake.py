"""Streaming ingestion jobs for raw rows, uploaded files and corrections."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame

from bidsieve.jobs.corrections import StoredRegister
from bidsieve.jobs.uploads import UPLOAD_SCOPE, summarize_uploads, with_error_message
from bidsieve.operators.cleaning import rejected_contracts, validate_contracts
from bidsieve.operators.sizing import spread
from bidsieve.plans.scoring import score_by_rules
from bidsieve.schema import CONTRACT_COLUMNS
from bidsieve.sources import dataset
from bidsieve.sources.tables import AppendTable
from bidsieve.sources.uploads import UPLOAD_ID, open_uploads
from bidsieve.streaming.job import Step, StreamJob


class ValidateExport(StreamJob):
    """Append valid rows to ``clean`` with typed columns, and invalid rows to ``quarantine`` with errors."""

    input_schema = dataset.EXPORT_SCHEMA

    @property
    def clean(self) -> AppendTable:
        """Rows that passed validation."""
        return AppendTable(self.spark, f"{self.path}/clean")

    @property
    def quarantine(self) -> AppendTable:
        """Rows that failed validation, with their raw values."""
        return AppendTable(self.spark, f"{self.path}/quarantine")

    def steps(self) -> list[Step]:
        return [(self.clean, self._keep), (self.quarantine, self._reject)]

    def _keep(self, raw_df: DataFrame, batch_id: int) -> None:
        self.clean.append(
            validate_contracts(spread(raw_df.select(*CONTRACT_COLUMNS))), batch_id
        )

    def _reject(self, raw_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(rejected_contracts(raw_df), batch_id)


class UploadInbox(StreamJob):
    """Write rule-based scores for each upload to ``scores``, and log every file in ``outcomes``."""

    input_schema = dataset.UPLOADS_SCHEMA

    @property
    def scores(self) -> AppendTable:
        """Scored contracts from all valid files."""
        return AppendTable(self.spark, f"{self.path}/scores")

    @property
    def outcomes(self) -> AppendTable:
        """One row per file, with its status and summary metrics or error message."""
        return AppendTable(self.spark, f"{self.path}/outcomes")

    def steps(self) -> list[Step]:
        # Memoize so that both steps share a single read of the micro-batch's files.
        open_cached = cache(open_uploads)
        return [
            (
                self.scores,
                lambda uploads, batch_id: self._score(
                    open_cached(uploads).contracts, batch_id
                ),
            ),
            (
                self.outcomes,
                lambda uploads, batch_id: self._log(
                    open_cached(uploads).checks, batch_id
                ),
            ),
        ]

    def _score(self, contracts: DataFrame, batch_id: int) -> None:
        self.scores.append(
            score_by_rules(contracts, self.settings, UPLOAD_SCOPE), batch_id
        )

    def _log(self, checks: DataFrame, batch_id: int) -> None:
        outcomes = summarize_uploads(
            with_error_message(checks), self.scores.last_written()
        ).select(
            UPLOAD_ID,
            "status",
            "valid_contracts",
            "rejected_records",
            "red_contracts",
            "value_at_risk",
            "max_risk_score",
            "error",
        )
        self.outcomes.append(outcomes, batch_id)


class ApplyCorrections(StreamJob):
    """Merge each micro-batch of corrections into ``register``, which is initialized from the baseline."""

    input_schema = dataset.CORRECTIONS_SCHEMA
    needs_baseline = True

    @property
    def register(self) -> StoredRegister:
        """The register with all processed corrections applied."""
        return StoredRegister(self.spark, f"{self.path}/register")

    def set_baseline(self, contracts: DataFrame) -> None:
        self.register.create(contracts)

    def steps(self) -> list[Step]:
        return [(self.register.table, self.register.merge)]
