"""Plain-text summary of a scoring run, with one row per line."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsieve.functions.labels import (
    CURRENCY,
    FACTOR_LABELS,
    LEVEL_LABELS,
    format_risk_line,
)
from bidsieve.plans.reports import TOP_RISKS, aggregate_overview, percent, top_risks
from bidsieve.schema import Scope


def risk_report(
    scores: DataFrame, generated_at: datetime | None = None, scope: Scope = ()
) -> DataFrame:
    """Build the report as ``line_no`` and ``line`` per scope. Empty input produces no lines.

    ``scores`` is scanned twice, so materialize it first. Without ``generated_at`` the report has no
    timestamp, and its text is deterministic.
    """
    lines = _format_metric_lines(generated_at)
    metric_lines = (
        aggregate_overview(scores, scope)
        .filter("total_contracts > 0")
        .select(*scope, F.posexplode(F.array(*lines)).alias("line_no", "line"))
        .withColumn("line_no", F.col("line_no") + 1)
    )
    top_risk_lines = top_risks(scores, TOP_RISKS, scope).select(
        *scope,
        (F.col("risk_rank") + len(lines)).alias("line_no"),
        format_risk_line(with_level=False).alias("line"),
    )
    return metric_lines.unionByName(top_risk_lines)


def _build_sections() -> dict[str, dict[str, Column]]:
    """Map each section heading to its metric labels and formatted values from the overview row."""

    def format_timestamp(column_name: str) -> Column:
        return F.substring_index(F.col(column_name).cast("string"), ".", 1)

    def format_level_count(level: str) -> Column:
        count_column = f"{level.lower()}_contracts"
        return F.format_string(
            "%s (%s%%)",
            F.format_number(count_column, 0),
            F.format_number(percent(count_column), 1),
        )

    return {
        "SUMMARY STATISTICS": {
            "Total Contracts Analyzed": F.format_number("total_contracts", 0),
            "Date Range": F.concat_ws(
                " to ", format_timestamp("first_date"), format_timestamp("last_date")
            ),
        },
        "RISK DISTRIBUTION": {
            **{
                f"{title} ({name})": format_level_count(name)
                for name, title in LEVEL_LABELS.items()
            },
            "Average Risk Score": F.format_number("avg_risk_score", 3),
        },
        "RISK FACTORS (Average Scores)": {
            title: F.format_number(f"avg_{name}", 3)
            for name, title in FACTOR_LABELS.items()
        },
        "HIGH-RISK ANALYSIS": {
            "Total High-Risk Contracts": F.format_number("red_contracts", 0),
            "Total Value at Risk": F.concat(
                F.format_number("value_at_risk", 2), F.lit(f" {CURRENCY}")
            ),
        },
        f"TOP {TOP_RISKS} HIGHEST RISK CONTRACTS": {},
    }


def _format_metric_lines(generated_at: datetime | None) -> list[Column]:
    lines: list[Column | str] = ["PROCUREMENT RISK ANALYSIS REPORT"]
    if generated_at:
        lines.append(f"Generated: {generated_at.isoformat(' ', 'seconds')}")
    for heading, metrics in _build_sections().items():
        lines += ["", heading, "=" * len(heading)]
        lines += [
            F.concat(F.lit(f"{label}: "), value) for label, value in metrics.items()
        ]
    return [F.lit(line) for line in lines]
