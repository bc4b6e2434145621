"""Filter rows by a key set of any size without shuffling them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsieve.session import HOT_KEY_ROWS
from bidsieve.sources.scratch import materialize

# Number of hash buckets for keys, which bounds the size of the broadcast.
SLOTS = 1 << 22

# Number of hash buckets for row counts. Beyond a few billion rows, buckets without a hot key look hot too.
_NUM_COUNT_BUCKETS = 1 << 16


def hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Hash a row's key into one of ``num_buckets`` buckets."""
    return F.pmod(F.xxhash64(*(keys or [F.lit(0)])), F.lit(num_buckets))


class KeyFilter:
    """Splits rows into those that may have one of the target keys and those that do not.

    Like a Bloom filter, it has false positives, at a rate that grows with the number of target keys. It
    has no false negatives, and all rows of a key get the same result. Use it where false positives only
    affect performance.

    Instead of keys, the target rows may supply their bucket through ``slot``, as computed by
    :func:`hash_bucket` for ``num_buckets``.
    """

    def __init__(
        self,
        targets: DataFrame,
        keys: Sequence[str],
        num_buckets: int | None = None,
        slot: Column | None = None,
    ) -> None:
        self._keys = list(keys)
        self._slot_count = num_buckets or SLOTS
        slot = self._slot() if slot is None else slot
        self._slots = F.broadcast(targets.select(slot.alias("_slot")).distinct())

    def _slot(self) -> Column:
        return hash_bucket(self._keys, self._slot_count)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is a target key or shares a hash bucket with one."""
        return rows.join(self._slots, self._slot() == F.col("_slot"), "left_semi")

    def matching_or(self, rows: DataFrame, condition: Column) -> DataFrame:
        """Return the :meth:`matching` rows and any others that satisfy ``condition``."""
        return (
            self.marked(rows, "_matches")
            .filter(F.col("_matches") | condition)
            .drop("_matches")
        )

    def marked(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is true for the :meth:`matching` rows."""
        joined = rows.join(self._slots, self._slot() == F.col("_slot"), "left")
        return joined.withColumn(name, F.col("_slot").isNotNull()).drop("_slot")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows that :meth:`matching` excludes."""
        return rows.join(self._slots, self._slot() == F.col("_slot"), "left_anti")


class HotKeyStats(NamedTuple):
    """The total row count and a hot-key filter per key set, or ``None`` where no key can be hot."""

    rows: int
    hot: list[KeyFilter | None]


def detect_hot_keys(rows: DataFrame, *key_sets: Sequence[str]) -> HotKeyStats:
    """Detect hot keys for several key sets in one scan, by counting rows per hash bucket instead of per key."""
    buckets = F.posexplode(
        F.array(*(hash_bucket(keys, _NUM_COUNT_BUCKETS) for keys in key_sets))
    ).alias("kind", "slot")
    counts = materialize(rows.select(buckets).groupBy("kind", "slot").count())
    is_hot = F.col("count") > HOT_KEY_ROWS.of(rows.sparkSession)
    hot_conditions = [is_hot & (F.col("kind") == i) for i in range(len(key_sets))]
    total_count, *hot_bucket_counts = counts.agg(
        F.zeroifnull(F.sum("count")), *map(F.count_if, hot_conditions)
    ).first()
    hot_filters = [
        (
            KeyFilter(counts.filter(condition), keys, _NUM_COUNT_BUCKETS, F.col("slot"))
            if num_hot_buckets
            else None
        )
        for keys, condition, num_hot_buckets in zip(
            key_sets, hot_conditions, hot_bucket_counts
        )
    ]
    return HotKeyStats(total_count // len(key_sets), hot_filters)
