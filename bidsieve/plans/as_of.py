"""Point-in-time scores, computed from only the contracts received by that time."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, Settings
from bidsieve.functions.amounts import total
from bidsieve.functions.dates import full_days_between
from bidsieve.operators.cutoffs import CUTOFF
from bidsieve.operators.history_as_of import pair_history_as_of
from bidsieve.operators.numbering import with_row_number
from bidsieve.operators.profiles import aggregate_pair_totals
from bidsieve.operators.running_totals import ARRIVAL, RunningMeasure, running_totals
from bidsieve.operators.sizing import get_sort_partition_count
from bidsieve.plans.market import customer_shares, roll_up_market_totals
from bidsieve.plans.scoring import rule_score_columns, score_by_rules
from bidsieve.schema import (
    AMOUNT,
    CONTRACT_COLUMNS,
    CUSTOMER,
    DATE,
    FACTORS,
    METHOD,
    PAIR,
    PROVIDER,
    RECEIVED_AT,
    ROW_ID,
)
from bidsieve.session import run_concurrently
from bidsieve.sources.scratch import materialize

_MARKET_FACTORS = ("supplier_concentration", "low_competition")


def compute_factors_as_of_arrival(
    history: DataFrame, new_contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the concentration, splitting and competition factors per ``row_id`` of the new valid contracts.

    Contracts are ordered by ``received_at``, then ``row_id``. Each is scored against ``history``,
    earlier arrivals and itself, so later arrivals never change its result.
    """
    projected = new_contracts.select(ROW_ID, *PAIR, METHOD, AMOUNT, DATE, RECEIVED_AT)
    arrivals = with_row_number(projected, [RECEIVED_AT, ROW_ID], ARRIVAL).drop(
        RECEIVED_AT
    )
    market_totals, pair_history = run_concurrently(
        new_contracts.sparkSession,
        lambda: _with_running_market_totals(history, arrivals),
        lambda: pair_history_as_of(history, arrivals, settings.splitting),
    )
    score_columns = rule_score_columns(settings)
    market_scores = market_totals.select(
        ROW_ID, *(score_columns[name].alias(name) for name in _MARKET_FACTORS)
    )
    splitting_scores = pair_history.withColumn(
        "contract_splitting", score_columns["contract_splitting"]
    )
    return market_scores.join(splitting_scores, ROW_ID).select(ROW_ID, *FACTORS[1:])


def _with_running_market_totals(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add running pair, party, method and market totals, including the current row, to each arrival.

    Each set of totals is computed from only the columns it needs, and the results are joined at the end.
    """
    row_count = RunningMeasure(F.lit(1))
    amount_sum = RunningMeasure(F.col(AMOUNT))
    method_usage = materialize(
        history.groupBy(METHOD, PROVIDER).agg(F.count("*").alias("uses"))
    )
    pair_measures = {
        "cp_contracts": row_count,
        "cp_total_value": amount_sum,
        "cp_first_date": RunningMeasure(F.col(DATE), F.min),
        "cp_last_date": RunningMeasure(F.col(DATE), F.max),
    }
    pair_totals = materialize(
        aggregate_pair_totals(history).select(*PAIR, *pair_measures)
    )

    def compute_running_pair_totals() -> DataFrame:
        df = running_totals(arrivals, pair_totals, PAIR, pair_measures)(arrivals)
        first = F.col("cp_first_date")
        last = F.col("cp_last_date")
        return materialize(
            df.withColumn("cp_duration_days", full_days_between(first, last)).drop(
                first, last
            )
        )

    def compute_running_method_usage() -> DataFrame:
        df = running_totals(
            arrivals, method_usage, [METHOD, PROVIDER], {"uses": row_count}
        )(arrivals)
        return materialize(df.select(ARRIVAL, METHOD, "uses"))

    running_pairs, running_usage = run_concurrently(
        arrivals.sparkSession, compute_running_pair_totals, compute_running_method_usage
    )

    # A running distinct count increments on the first occurrence of each key.
    new_pair_count, first_use_count = (
        RunningMeasure((F.col(name) == 1).cast("int"))
        for name in ("cp_contracts", "uses")
    )
    customer_measures = {
        "customer_contracts": row_count,
        "customer_total_value": amount_sum,
        "customer_unique_providers": new_pair_count,
    }
    provider_measures = {
        "provider_contracts": row_count,
        "provider_total_value": amount_sum,
        "provider_unique_customers": new_pair_count,
    }
    method_measures = {
        "method_contracts": row_count,
        "method_unique_providers": first_use_count,
    }
    method_totals = (
        method_usage.groupBy(METHOD)
        .agg(F.sum("uses"), F.count("*"))
        .toDF(METHOD, *method_measures)
    )
    rollup_exprs = (F.sum("cp_contracts"), total(F.col("cp_total_value")), F.count("*"))
    customer_totals = (
        pair_totals.groupBy(CUSTOMER)
        .agg(*rollup_exprs)
        .toDF(CUSTOMER, *customer_measures)
    )
    provider_totals = (
        pair_totals.groupBy(PROVIDER)
        .agg(*rollup_exprs)
        .toDF(PROVIDER, *provider_measures)
    )

    def compute_measures(
        df: DataFrame,
        initial_totals: DataFrame,
        keys: list[str],
        measures: dict[str, RunningMeasure],
    ) -> DataFrame:
        return running_totals(df, initial_totals, keys, measures)(df).select(
            ARRIVAL, *measures
        )

    with_customer, *measure_dfs = run_concurrently(
        arrivals.sparkSession,
        lambda: running_totals(
            running_pairs, customer_totals, [CUSTOMER], customer_measures
        ),
        lambda: compute_measures(
            running_pairs, provider_totals, [PROVIDER], provider_measures
        ),
        lambda: compute_measures(
            running_usage, method_totals, [METHOD], method_measures
        ),
        lambda: compute_measures(
            arrivals,
            roll_up_market_totals(pair_totals),
            [],
            {"market_value": amount_sum},
        ),
    )
    enriched = with_customer(running_pairs).withColumns(customer_shares())
    method_contracts = F.when(F.col(METHOD).isNotNull(), F.col("method_contracts"))
    return reduce(
        lambda acc, df: acc.join(df, ARRIVAL), measure_dfs, enriched
    ).withColumns(
        {
            "provider_market_share": F.col("provider_total_value")
            / F.col("market_value"),
            "method_contracts": method_contracts,
            "method_competition_ratio": F.col("method_unique_providers")
            / method_contracts,
        }
    )


def build_level_history(
    contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an SCD Type 2 history of rule-based risk levels for valid contracts with a ``received_at``.

    Each quarter in which a contract was received ends in a cutoff, at which all earlier contracts are
    scored as the full dataset. Each interval has ``valid_from``, the ``risk_score`` at that time, and
    ``valid_to``, which is null for the contract's latest interval. All cutoffs are scored in one pass,
    and a contract is replicated per cutoff only after it reaches the task that scores it.
    """
    next_quarter = F.add_months(F.trunc(F.col(RECEIVED_AT).cast("date"), "quarter"), 3)
    dated_contracts = contracts.select(
        *CONTRACT_COLUMNS, F.unix_date(next_quarter).alias(CUTOFF)
    ).dropna(subset=CUTOFF)
    counts_by_cutoff = dict(sorted(dated_contracts.groupBy(CUTOFF).count().collect()))

    contract_window = Window.partitionBy(ROW_ID).orderBy(CUTOFF)
    cutoff_timestamp = F.date_from_unix_date(CUTOFF).cast("timestamp_ntz")
    return (
        score_by_rules(
            dated_contracts, settings, [CUTOFF], cutoffs=list(counts_by_cutoff)
        )
        .repartition(
            get_sort_partition_count(
                contracts.sparkSession, sum(accumulate(counts_by_cutoff.values()))
            ),
            ROW_ID,
        )
        .withColumn("before", F.lag("risk_level").over(contract_window))
        .filter("before IS DISTINCT FROM risk_level")
        .withColumns(
            {
                "valid_from": cutoff_timestamp,
                "valid_to": F.lead(cutoff_timestamp).over(contract_window),
            }
        )
        .select(ROW_ID, "valid_from", "valid_to", "risk_level", "risk_score")
    )
