"""Streaming jobs that update metrics, alerts and scores as typed contracts arrive.

Tables are bucketed by month, customer or pair, so a micro-batch reads only the affected buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsieve.functions.amounts import total
from bidsieve.functions.dates import month_index, year_month
from bidsieve.functions.risk import HIGH_FACTOR_THRESHOLD
from bidsieve.functions.rules import concentration, price
from bidsieve.operators.cleaning import clean_contracts
from bidsieve.operators.key_filter import KeyFilter
from bidsieve.operators.profiles import method_benchmarks, filter_known_method
from bidsieve.plans import market
from bidsieve.plans.detectors import contract_splitting
from bidsieve.plans.scoring import score_contracts
from bidsieve.schema import (
    AMOUNT,
    CONTRACT_COLUMNS,
    CUSTOMER,
    DATE,
    METHOD,
    PAIR,
    PROVIDER,
    RECEIVED_AT,
    ROW_ID,
)
from bidsieve.session import run_concurrently
from bidsieve.sources import dataset
from bidsieve.sources.scratch import materialize, scratch_scope
from bidsieve.sources.tables import AppendTable, KeyedTable, Table
from bidsieve.streaming.job import Step, StreamJob


class ContractMonitor(StreamJob):
    """Base class for jobs that process the valid rows of a typed contract stream."""

    input_schema = dataset.REGISTER_SCHEMA

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_contracts(stream_df).select(*CONTRACT_COLUMNS)


class MonthlyMethodMonitor(ContractMonitor):
    """Maintain monthly volume and competition metrics per method in ``months``, including late data.

    The state store holds running sums per month, method and provider, giving exact provider counts
    with fixed-size state entries. Only the months that a micro-batch changes are rolled up and written.
    """

    output_mode = "update"

    @property
    def months(self) -> KeyedTable:
        """One row per month and method."""
        return KeyedTable(self.spark, f"{self.path}/months", ["year_month", METHOD])

    @property
    def providers(self) -> KeyedTable:
        """One row per month, method and provider."""
        key_cols = [*self.months.key, PROVIDER]
        return KeyedTable(
            self.spark, f"{self.path}/providers", key_cols, bucketed_by=["year_month"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        key_cols, date_col = self.months.key, F.col(DATE)
        contracts = filter_known_method(clean_contracts(stream_df)).withColumn(
            "year_month", year_month(date_col)
        )
        is_late = month_index(F.col(RECEIVED_AT)) > month_index(date_col)
        return contracts.groupBy(*key_cols, PROVIDER).agg(
            F.count("*").alias("contracts"),
            total(F.col(AMOUNT)).alias("total_value"),
            F.count_if(is_late).alias("late_contracts"),
        )

    def steps(self) -> list[Step]:
        return [(self.providers, self.providers.merge), (self.months, self._roll_up)]

    def _roll_up(self, updates: DataFrame, batch_id: int) -> None:
        key_cols = self.months.key
        provider_totals = KeyFilter(updates, key_cols).matching(
            self.providers.read(near=updates)
        )
        monthly_totals = provider_totals.groupBy(*key_cols).agg(
            F.sum("contracts").alias("contracts"),
            total(F.col("total_value")).alias("total_value"),
            F.count("*").alias("providers"),
            (F.count("*") / F.sum("contracts")).alias("competition_ratio"),
            F.sum("late_contracts").alias("late_contracts"),
        )
        self.months.merge(monthly_totals, batch_id)


class PairConcentrationMonitor(ContractMonitor):
    """Maintain a ``watchlist`` of providers that account for most of a customer's contracts or spend.

    A new contract lowers the shares of the customer's other providers, so all are re-evaluated.
    """

    @property
    def pairs(self) -> KeyedTable:
        """Running contract count and total value per customer-provider pair."""
        return KeyedTable(
            self.spark, f"{self.path}/pairs", PAIR, bucketed_by=[CUSTOMER]
        )

    @property
    def watchlist(self) -> KeyedTable:
        """Pairs that currently exceed a concentration threshold."""
        return KeyedTable(
            self.spark, f"{self.path}/watchlist", PAIR, bucketed_by=[CUSTOMER]
        )

    def steps(self) -> list[Step]:
        return [(self.pairs, self._add_up), (self.watchlist, self._reassess)]

    def _add_up(self, contracts: DataFrame, batch_id: int) -> None:
        subtotals = contracts.selectExpr(
            *PAIR, "1L AS cp_contracts", f"{AMOUNT} AS cp_total_value"
        )
        if self.pairs.exists():
            subtotals = subtotals.unionByName(
                KeyFilter(contracts, PAIR).matching(self.pairs.read(near=contracts))
            )
        totals = subtotals.groupBy(*PAIR).agg(
            F.sum("cp_contracts").alias("cp_contracts"),
            total(F.col("cp_total_value")).alias("cp_total_value"),
        )
        self.pairs.merge(totals, batch_id)

    def _reassess(self, contracts: DataFrame, batch_id: int) -> None:
        customer_filter = KeyFilter(contracts, [CUSTOMER])
        pair_totals = materialize(
            customer_filter.matching(self.pairs.read(near=contracts))
        )
        customer_totals = pair_totals.groupBy(CUSTOMER).agg(
            F.sum("cp_contracts").alias("customer_contracts"),
            total(F.col("cp_total_value")).alias("customer_total_value"),
            F.count("*").alias("customer_unique_providers"),
        )
        share_cols = market.customer_shares()
        rules = self.settings.concentration
        flagged_pairs = (
            market.customer_lookup(customer_totals)(pair_totals)
            .withColumns(share_cols)
            .filter(
                concentration.count_concentration(rules)
                | concentration.spend_concentration(rules)
            )
        )
        self.watchlist.restate(
            flagged_pairs.select(*pair_totals.columns, *share_cols),
            customer_filter.matching,
            batch_id,
            near=contracts,
        )


class ContractSplittingMonitor(ContractMonitor):
    """Insert, update and delete ``alerts`` for contracts suspected of being part of a split purchase.

    A new contract can change the scores of even its pair's oldest contracts, so each affected pair
    is rescored from its stored history. Only changed alerts are written.
    """

    @property
    def history(self) -> AppendTable:
        """All valid contracts received so far, with the columns used by the splitting rules."""
        return AppendTable(self.spark, f"{self.path}/history", bucketed_by=PAIR)

    @property
    def alerts(self) -> KeyedTable:
        """Contracts whose splitting factor currently exceeds ``HIGH_FACTOR_THRESHOLD``."""
        return KeyedTable(
            self.spark, f"{self.path}/alerts", [*PAIR, ROW_ID], bucketed_by=PAIR
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return super().prepare(stream_df).select(ROW_ID, *PAIR, DATE, AMOUNT)

    def steps(self) -> list[Step]:
        return [(self.history, self.history.append), (self.alerts, self._revise)]

    def _revise(self, contracts: DataFrame, batch_id: int) -> None:
        pair_filter = KeyFilter(contracts, PAIR)
        scored_df = contract_splitting(
            pair_filter.matching(self.history.read(near=contracts)), self.settings
        )
        high_risk_df = scored_df.filter(
            F.col("contract_splitting") > HIGH_FACTOR_THRESHOLD
        )
        alerts = high_risk_df.select(ROW_ID, *PAIR, DATE, "contract_splitting")
        self.alerts.restate(alerts, pair_filter.matching, batch_id, near=contracts)


class PriceScreeningMonitor(ContractMonitor):
    """Screen incoming contracts against fixed baseline benchmarks and append results to ``screened``.

    If the baseline has ``received_at``, its maximum is stored with the benchmarks. Contracts received
    at or before that time are skipped, so the full register can safely be used as stream input.
    """

    needs_baseline = True

    @property
    def methods(self) -> Table:
        """Baseline statistics per method."""
        return Table(self.spark, f"{self.path}/methods")

    @property
    def price_levels(self) -> Table:
        """The baseline's cutoff for extreme amounts and its ``baseline_end`` timestamp."""
        return Table(self.spark, f"{self.path}/price_levels")

    @property
    def screened(self) -> AppendTable:
        """Price flags and statistical score for every valid contract screened so far."""
        return AppendTable(self.spark, f"{self.path}/screened")

    def set_baseline(self, contracts: DataFrame) -> None:
        if self.price_levels.exists():
            return
        valid_df = clean_contracts(contracts)
        with scratch_scope(self.spark):
            _, price_levels = run_concurrently(
                self.spark,
                lambda: self.methods.replace(method_benchmarks(valid_df)),
                lambda: market.price_levels(valid_df, self.settings.price),
            )
            received_at = (
                F.col(RECEIVED_AT) if RECEIVED_AT in valid_df.columns else F.lit(None)
            )
            baseline_end = valid_df.agg(
                F.max(received_at.cast("timestamp_ntz"))
            ).scalar()
            self.price_levels.replace(
                price_levels.withColumn("baseline_end", baseline_end)
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        enriched_df = market.market_lookup(self.price_levels.read())(stream_df)
        if RECEIVED_AT in stream_df.columns:
            enriched_df = enriched_df.filter(
                f"({RECEIVED_AT} <= baseline_end) IS NOT TRUE"
            )
        return super().prepare(enriched_df)

    def steps(self) -> list[Step]:
        return [(self.screened, self._screen)]

    def _screen(self, contracts: DataFrame, batch_id: int) -> None:
        with_method_stats = market.method_lookup(self.methods.read())
        with_cutoff = market.market_lookup(self.price_levels.read())
        verdict = price.verdict(self.settings.price)
        result_cols = {
            "has_baseline": F.col("method_contracts").isNotNull(),
            **verdict.flags,
            "statistical_score": verdict.score,
        }
        screened_df = with_cutoff(with_method_stats(contracts)).withColumns(result_cols)
        self.screened.append(screened_df.select(ROW_ID, *result_cols), batch_id)


class RiskScoreMonitor(ContractMonitor):
    """Recompute ``scores`` for all contracts after each micro-batch, including the forest model.

    Scores are never final, because every new contract affects the market statistics and the model.
    Each refresh rescores the full history, so choose the trigger interval accordingly.
    """

    copies_batch = False

    @property
    def history(self) -> AppendTable:
        """All valid contracts received so far."""
        return AppendTable(self.spark, f"{self.path}/history")

    @property
    def scores(self) -> Table:
        """Scores from the latest completed refresh."""
        return Table(self.spark, f"{self.path}/scores")

    def steps(self) -> list[Step]:
        return [(self.history, self.history.append), (self.scores, self._refresh)]

    def _refresh(self, _: DataFrame, batch_id: int) -> None:
        self.scores.replace(
            score_contracts(self.history.read(), self.settings), batch_id
        )
