"""Apply contract amendments, additions and withdrawals to the register, its profiles and its scores.

A correction holds the full new state of one ``row_id``. The latest ``issued_at`` takes precedence,
with ties broken by the highest ``correction_id``, and any correction supersedes the original row.
Late, duplicate and out-of-order corrections are therefore safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, Settings
from bidsieve.functions.risk import level_severity
from bidsieve.operators.cleaning import clean_contracts
from bidsieve.operators.key_filter import KeyFilter
from bidsieve.operators.numbering import get_top_n
from bidsieve.operators.profiles import pair_profile
from bidsieve.plans.scoring import score_by_rules
from bidsieve.schema import CONTRACT_COLUMNS, PAIR, ROW_ID
from bidsieve.session import run_concurrently
from bidsieve.sources.scratch import materialize, scratch_scope
from bidsieve.sources.tables import KeyedTable, Table

_PRECEDENCE_COLUMNS = ("issued_at", "correction_id")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each row id."""
    df = corrections.select(*CONTRACT_COLUMNS, *_PRECEDENCE_COLUMNS, "withdrawn")
    return get_top_n(
        df, [F.desc(name) for name in _PRECEDENCE_COLUMNS], 1, "_place", [ROW_ID]
    ).drop("_place")


def apply_corrections(register: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the register with corrections applied. The result is not validated.

    Only rows that may match a correction are joined; the rest pass through without a shuffle.
    """
    latest = get_latest_corrections(corrections)
    id_filter = KeyFilter(
        corrections.select(F.col(ROW_ID).try_cast(register.schema[ROW_ID].dataType)),
        [ROW_ID],
    )
    false_positives = id_filter.matching(register).join(latest, ROW_ID, "left_anti")
    unchanged = id_filter.others(register).unionByName(false_positives)
    upserts = latest.filter("NOT withdrawn")
    return unchanged.select(*CONTRACT_COLUMNS).unionByName(
        upserts.select(*CONTRACT_COLUMNS)
    )


class StoredRegister:
    """A persisted register table that corrections are merged into.

    Withdrawn rows are kept as tombstones, hidden from readers, so that a late-arriving older
    correction cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, [ROW_ID])

    def create(self, register: DataFrame) -> None:
        """Create the table from the uncorrected register if it does not exist."""
        if not self.table.exists():
            self.table.replace(
                register.selectExpr(
                    *CONTRACT_COLUMNS,
                    "CAST(NULL AS timestamp_ntz) AS issued_at",
                    "CAST(NULL AS bigint) AS correction_id",
                    "false AS withdrawn",
                )
            )

    def merge(self, corrections: DataFrame, batch_id: int | None = None) -> None:
        """Atomically upsert the corrections that are newer than the stored rows."""
        latest = get_latest_corrections(corrections)
        precedence = F.struct(*_PRECEDENCE_COLUMNS)
        applied = self.table.read().filter(F.col("correction_id").isNotNull())
        joined = latest.join(
            applied.select(ROW_ID, precedence.alias("_applied")), ROW_ID, "left"
        )
        updates = joined.filter(
            F.col("_applied").isNull() | (precedence > F.col("_applied"))
        )
        self.table.merge(updates.drop("_applied"), batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the active rows, each with the ``correction_id`` that last changed it, if any."""
        return (
            self.table.read()
            .filter("NOT withdrawn")
            .select(*CONTRACT_COLUMNS, "correction_id")
        )


def refresh_pair_profile(
    profiles: KeyedTable, register: DataFrame, corrections: DataFrame
) -> None:
    """Incrementally refresh the stored profiles of ``register`` to reflect the corrections.

    Only the old and new pairs of corrected rows are re-aggregated and rewritten. They are fully
    recomputed because a pair's first and last dates cannot be retracted with a delta.
    """
    originals = register.join(
        corrections.select(ROW_ID).distinct(), ROW_ID, "left_semi"
    )
    old_and_new = originals.select(*CONTRACT_COLUMNS).unionByName(
        corrections.select(*CONTRACT_COLUMNS)
    )
    affected_pairs = KeyFilter(clean_contracts(old_and_new), PAIR)
    affected_contracts = affected_pairs.matching(
        clean_contracts(apply_corrections(register, corrections))
    )
    profiles.restate(pair_profile(affected_contracts), affected_pairs.matching)


def find_level_changes(
    old_scores: DataFrame, new_scores: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the contracts whose risk level was added, removed or changed between two scoring runs.

    The ``corrected`` column is true for contracts that have a correction, and false for those whose
    level changed only because the statistics shifted.
    """
    joined = old_scores.selectExpr(
        ROW_ID, "risk_score AS old_score", "risk_level AS old_level"
    ).join(
        new_scores.selectExpr(
            ROW_ID, "risk_score AS new_score", "risk_level AS new_level"
        ),
        ROW_ID,
        "full",
    )
    old_level = F.col("old_level")
    new_level = F.col("new_level")
    change_kind = (
        F.when(old_level.isNull(), "added")
        .when(new_level.isNull(), "removed")
        .when(level_severity(new_level) > level_severity(old_level), "raised")
        .otherwise("lowered")
    )
    correction_counts = corrections.groupBy(ROW_ID).count()
    changed = joined.filter(~old_level.eqNullSafe(new_level)).join(
        correction_counts, ROW_ID, "left"
    )
    return changed.select(
        ROW_ID,
        change_kind.alias("change_kind"),
        F.col("count").isNotNull().alias("corrected"),
        *joined.columns[1:],
    )


def rescore_after_corrections(
    register: DataFrame,
    corrections: DataFrame,
    path: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the ``scores`` and ``level_changes`` tables under ``path`` and return the changes.

    The old scores are computed from ``register`` rather than read from the table, so a rerun
    reports the same changes even if the previous run was interrupted after overwriting the scores.
    """
    spark = register.sparkSession
    scores = Table(spark, f"{path}/scores")
    changes = Table(spark, f"{path}/level_changes")
    with scratch_scope(spark):
        old_scores, _ = run_concurrently(
            spark,
            lambda: score_by_rules(register, settings),
            lambda: scores.replace(
                score_by_rules(
                    materialize(apply_corrections(register, corrections)), settings
                )
            ),
        )
        changes.replace(find_level_changes(old_scores, scores.read(), corrections))
    return changes.read()
