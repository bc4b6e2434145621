"""Summaries and ranked lists of scored contracts.

All reports read the published, rounded scores. Reports that take a ``scope`` are computed per scope.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsieve.functions.amounts import total, sum_where
from bidsieve.functions.dates import year_month
from bidsieve.functions.labels import FACTOR_LABELS, risk_indicators, format_risk_line
from bidsieve.functions.risk import (
    HIGH_FACTOR_THRESHOLD,
    is_red,
    level_counts,
    mean_score,
    to_thousandths,
)
from bidsieve.operators.numbering import get_top_n, with_row_number
from bidsieve.schema import AMOUNT, DATE, FACTORS, LEVELS, METHOD, ROW_ID, SCORES, Scope
from bidsieve.sources.scratch import materialize

HISTOGRAM_BINS = 50
TOP_RISKS = 10
HIGH_RISK_EXPORT_ROWS = 50

_COLOURS = ("red", "yellow", "green")


def risk_sort_order() -> list[Column]:
    """Return the sort order for all rankings: published score descending, with ties broken by row id."""
    return [F.desc("risk_score"), F.asc(ROW_ID)]


def filter_level(scores: DataFrame, level: str) -> DataFrame:
    """Filter contracts to one risk level. Apply after scoring; filtering earlier would change every statistic."""
    if level not in LEVELS:
        raise ValueError(
            f"Unknown risk level {level!r}; expected one of {', '.join(LEVELS)}"
        )
    return scores.filter(F.col("risk_level") == level)


def aggregate_overview(scores: DataFrame, scope: Scope = ()) -> DataFrame:
    """Compute all summary metrics in one aggregation. Spark prunes any that are unused downstream."""
    return scores.groupBy(*scope).agg(
        F.count("*").alias("total_contracts"),
        *level_counts(),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        *(mean_score(F.col(name)).alias(f"avg_{name}") for name in SCORES),
        F.max("risk_score").alias("max_risk_score"),
        sum_where(is_red(), F.col(AMOUNT)).alias("value_at_risk"),
        *(
            F.count_if(is_red() & (F.col(name) > HIGH_FACTOR_THRESHOLD)).alias(
                f"red_with_{name}"
            )
            for name in FACTORS
        ),
    )


def percent(numerator_col: str, denominator_col: str = "total_contracts") -> Column:
    """Return one column as a percentage of another, or null if the denominator is 0."""
    return F.try_divide(F.col(numerator_col) * 100, denominator_col)


def _unpivot(
    col_names: Sequence[str], rows: Iterable[Sequence[Column | str]]
) -> Column:
    """Return a generator column that unpivots one wide row into ``rows``. Strings are treated as literals."""
    structs = (
        F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(col_names, row, strict=True)
            )
        )
        for row in rows
    )
    return F.inline(F.array(*structs))


def risk_summary(scores: DataFrame, scope: Scope = ()) -> DataFrame:
    """Return the total contract count, the count and percentage per risk level, and the mean risk score."""
    return aggregate_overview(scores, scope).select(
        *scope,
        "total_contracts",
        *(f"{colour}_contracts" for colour in _COLOURS),
        *(
            percent(f"{colour}_contracts").alias(f"{colour}_percent")
            for colour in _COLOURS
        ),
        "avg_risk_score",
    )


def level_distribution(scores: DataFrame, scope: Scope = ()) -> DataFrame:
    """Count contracts per risk level, including empty levels, and rank by count. Ties share a rank."""
    counts = {level: F.col(f"{level.lower()}_contracts") for level in LEVELS}
    rows = (
        (
            level,
            count,
            reduce(
                add,
                ((other > count).cast("int") for other in counts.values()),
                F.lit(1),
            ),
        )
        for level, count in counts.items()
    )
    levels = _unpivot(["risk_level", "contracts", "size_rank"], rows)
    return (
        aggregate_overview(scores, scope)
        .select(*scope, levels)
        .sortWithinPartitions(*scope, "size_rank")
    )


def factor_means(scores: DataFrame, scope: Scope = ()) -> DataFrame:
    """Return the mean of each factor over all contracts."""
    rows = ((label, F.col(f"avg_{name}")) for name, label in FACTOR_LABELS.items())
    return aggregate_overview(scores, scope).select(
        *scope, _unpivot(["factor", "mean_score"], rows)
    )


def factor_prevalence(scores: DataFrame, scope: Scope = ()) -> DataFrame:
    """Count the RED contracts with a high score on each factor. Returns no rows if no contract is RED."""
    rows = (
        (label, F.col(f"red_with_{name}"), percent(f"red_with_{name}", "red_contracts"))
        for name, label in FACTOR_LABELS.items()
    )
    overview = aggregate_overview(scores, scope).filter("red_contracts > 0")
    return overview.select(
        *scope, _unpivot(["factor", "flagged_contracts", "percent"], rows)
    )


def score_histogram(
    scores: DataFrame, num_bins: int = HISTOGRAM_BINS, scope: Scope = ()
) -> DataFrame:
    """Count contracts in equal-width risk score bins from 0 to 1, including empty bins.

    Bins are computed from integer thousandths, so a score on an edge always goes to the upper bin.
    """
    bin_index = F.least(
        F.floor(to_thousandths(F.col("risk_score")) * num_bins / 1000),
        F.lit(num_bins - 1),
    )
    non_empty_bins = scores.groupBy(*scope, bin_index.cast("int").alias("bin")).count()
    counts = non_empty_bins.groupBy(*scope).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
    )
    return counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    ).select(
        *scope,
        "bin",
        (F.col("bin") / num_bins).alias("lower_edge"),
        ((F.col("bin") + 1) / num_bins).alias("upper_edge"),
        F.zeroifnull(F.try_element_at("counts", "bin")).alias("contracts"),
    )


def monthly_levels(scores: DataFrame, scope: Scope = ()) -> DataFrame:
    """Count contracts per risk level and calendar month. Months without contracts are omitted."""
    month = year_month(F.col(DATE)).alias("year_month")
    return scores.groupBy(*scope, month).agg(*level_counts(LEVELS))


def value_at_risk(scores: DataFrame) -> DataFrame:
    """Roll up the count and value of all contracts and RED contracts by year and method, by year, and overall."""
    by_year_method = scores.groupBy(
        F.year(DATE).cast("string").alias("year"),
        F.coalesce(F.col(METHOD).cast("string"), F.lit("none")).alias("method"),
    ).agg(
        F.count("*").alias("contracts"),
        total(F.col(AMOUNT)).alias("total_value"),
        F.count_if(is_red()).alias("red_contracts"),
        sum_where(is_red(), F.col(AMOUNT)).alias("value_at_risk"),
    )
    stack_expr = "stack(3, year, method, year, 'all', 'all', 'all') AS (year_label, method_label)"
    # The zero row ensures a grand total row even when the input is empty.
    zero_row = scores.sparkSession.sql("VALUES ('all', 'all', 0L, 0D, 0L, 0D)")
    return (
        by_year_method.selectExpr(stack_expr, *by_year_method.columns[2:])
        .union(zero_row)
        .groupBy("year_label", "method_label")
        .agg(
            F.sum("contracts").alias("contracts"),
            total(F.col("total_value")).alias("total_value"),
            F.sum("red_contracts").alias("red_contracts"),
            total(F.col("value_at_risk")).alias("value_at_risk"),
        )
    )


def top_risks(
    scores: DataFrame, count: int = TOP_RISKS, scope: Scope = ()
) -> DataFrame:
    """Return the highest-risk contracts of any level, with their ``risk_rank`` and a formatted log ``line``."""
    ranked = get_top_n(scores, risk_sort_order(), count, "risk_rank", scope)
    return ranked.withColumn("line", format_risk_line())


def high_risk_contracts(
    scores: DataFrame, count: int = HIGH_RISK_EXPORT_ROWS, scope: Scope = ()
) -> DataFrame:
    """Return the highest-risk RED contracts, with their rank, month and the factors that flagged them."""
    ranked = get_top_n(
        scores.filter(is_red()), risk_sort_order(), count, "risk_rank", scope
    )
    return ranked.withColumns(
        {"year_month": year_month(F.col(DATE)), "risk_indicators": risk_indicators()}
    )


def review_queue(scores: DataFrame) -> DataFrame:
    """Return all RED contracts, with their ``risk_rank`` and the factors that flagged them."""
    # Materialize first, because a global sort evaluates its input an extra time to sample range boundaries.
    red_contracts = materialize(scores.filter(is_red()))
    ranked = with_row_number(red_contracts, risk_sort_order(), "risk_rank")
    return ranked.withColumn("risk_indicators", risk_indicators())


def dashboard_panels(scores: DataFrame, scope: Scope = ()) -> DataFrame:
    """Return all dashboard chart metrics in long format: ``panel``, ``label`` and ``value``.

    ``scores`` is scanned three times, so materialize it first.
    """
    col_names = ["panel", "label", "value"]
    count_cols = {level: f"{level.lower()}_contracts" for level in LEVELS}
    overview_rows = [
        *(
            ("overview", name, F.col(name))
            for name in ("total_contracts", "avg_risk_score")
        ),
        *(("level_count", level, F.col(count)) for level, count in count_cols.items()),
        *(
            ("level_percent", level, percent(count))
            for level, count in count_cols.items()
        ),
        *(
            ("factor_mean", label, F.col(f"avg_{name}"))
            for name, label in FACTOR_LABELS.items()
        ),
        *(
            ("factor_prevalence", label, percent(f"red_with_{name}", "red_contracts"))
            for name, label in FACTOR_LABELS.items()
        ),
    ]
    monthly_rows = [
        ("monthly", F.concat("year_month", F.lit(f" {level}")), F.col(count))
        for level, count in count_cols.items()
    ]
    histogram_rows = [("histogram", F.col("bin").cast("string"), F.col("contracts"))]
    # Group by a constant so that empty input yields no rows, unlike a global aggregation.
    df = scores.withColumn("_all", F.lit(True))
    group_keys = [*scope, "_all"]
    panels = (
        aggregate_overview(df, group_keys).select(
            *scope, _unpivot(col_names, overview_rows)
        ),
        score_histogram(df, scope=group_keys).select(
            *scope, _unpivot(col_names, histogram_rows)
        ),
        monthly_levels(df, group_keys).select(
            *scope, _unpivot(col_names, monthly_rows)
        ),
    )
    return reduce(DataFrame.unionByName, panels).filter(F.col("value").isNotNull())
