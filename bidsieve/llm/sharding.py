"""Build byte-balanced shards with a histogram sort, using only DataFrame operations.

See Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm", ICPP 1993. Each splitter is
known to lie in a histogram bin. Each pass subdivides the unresolved bins with probe keys and counts the
exact bytes and rows between them, which either resolves a splitter or narrows its bin. The passes read
only keys and sizes, and the histograms do not grow with the data. The rows are then shuffled once.

Additional splitters divide each shard into ranges, so the sort runs across all shuffle partitions.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidsieve.llm.corpus import text_or_empty, get_unused_column_name
from bidsieve.llm.repeats import with_duplicate_index
from bidsieve.operators.sizing import get_cpu_bound_partition_count
from bidsieve.sources.scratch import materialize

ID_BYTES = 8
PROBES_PER_PASS = 16_384

# This many duplicates shift a boundary by a few rows at most, so separating them is not worth a shuffle.
MAX_COLOCATED_DUPLICATES = 4

_KEY_TYPE = "decimal(38,0)"


class HistogramBin(NamedTuple):
    """Byte and row counts for keys from ``low`` to ``high``, plus cumulative counts for all smaller keys."""

    low: int
    high: int
    bytes_below: int
    rows_below: int
    bytes: int
    rows: int


class RangeBoundary(NamedTuple):
    """The lower bound of a key range, with exact byte and row counts for all smaller keys."""

    key: int
    bytes_below: int
    rows_below: int


def shard_documents(
    docs: DataFrame, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Assign documents to shards, adding ``size`` (UTF-8 text bytes plus 8), ``shard`` and ``slot``.

    Rows are ordered by a hash of the text, then by a hash of the other columns. This mixes sources and
    keeps identical texts adjacent, while still letting a large group of them span several shards.

    Null and empty texts have size 8. Each duplicate row gets its own slot. Larger groups of duplicates
    are indexed first, at the cost of an extra shuffle, so that shard boundaries can split them. Empty
    input returns an empty result. Other columns are preserved unless named like one of the three above.
    """

    def hash_to_decimal(value: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(value), 2).cast("decimal(19,0)")

    index_col = get_unused_column_name(docs, "repeat")
    non_text_fields = F.struct("*").dropFields("text").cast("string")
    key = hash_to_decimal(text_or_empty()) * F.lit(1 << 62) + hash_to_decimal(
        non_text_fields
    )
    size = F.octet_length(text_or_empty()).cast("long") + ID_BYTES
    sized_df = with_duplicate_index(
        docs, index_col, MAX_COLOCATED_DUPLICATES
    ).withColumn("size", size)
    return histogram_sort(sized_df, key, F.col("size"), num_shards, tolerance).drop(
        index_col
    )


def histogram_sort(
    rows: DataFrame, key: Column, size: Column, num_shards: int, tolerance: float
) -> DataFrame:
    """Sort rows into shards by an integer ``key`` of up to 37 digits, adding ``shard`` and ``slot``.

    Each shard boundary is within ``tolerance`` times the shard size of its ideal position, or else at
    the nearest position between two keys. Slots are consecutive from 0 in key order. Null keys and
    sizes are treated as 0. The input is read twice, so it must be deterministic.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    key = F.coalesce(key.cast(_KEY_TYPE), F.lit(0))
    size = F.coalesce(size.cast("long"), F.lit(0))
    ranges_per_shard = ceil(get_cpu_bound_partition_count(rows) / num_shards)
    weights = materialize(rows.select(key.alias("key"), size.alias("size")))
    # Keep the tolerance below half a range so that splitters cannot end up out of order.
    splitters = find_splitters(
        weights, num_shards * ranges_per_shard, min(tolerance * ranges_per_shard, 0.25)
    )
    slot_offsets = [
        splitter.rows_below
        - splitters[range_idx - range_idx % ranges_per_shard].rows_below
        for range_idx, splitter in enumerate(splitters)
    ]

    key_col = get_unused_column_name(rows, "key")
    range_col = get_unused_column_name(rows, "range")
    range_id = F.col(range_col)
    ranged_df = rows.withColumn(key_col, key).withColumn(
        range_col,
        _bisect_right([splitter.key for splitter in splitters[1:]], F.col(key_col)),
    )
    tie_breaker = F.xxhash64(
        *(F.col(f"`{name.replace('`', '``')}`").cast("string") for name in rows.columns)
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy(range_id).orderBy(key_col, tie_breaker))
        - 1
    )
    shard_columns = {
        "shard": F.floor(range_id / ranges_per_shard).cast("int"),
        "slot": F.get(_array_literal(slot_offsets, "long"), range_id) + index_in_range,
    }
    return (
        ranged_df.repartitionById(len(splitters), range_id)
        .withColumns(shard_columns)
        .drop(key_col, range_col)
    )


def find_splitters(
    weights: DataFrame, num_ranges: int, tolerance: float
) -> list[RangeBoundary]:
    """Return the lower bounds of ``num_ranges`` ranges of ``key`` with roughly equal total ``size``."""
    low, high, total_bytes, num_rows = weights.agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    ).first()
    root_bin = HistogramBin(
        int(low or 0), int(high or 0), 0, 0, total_bytes or 0, num_rows
    )
    tolerance_bytes = tolerance * root_bin.bytes / num_ranges
    splitters: dict[int, RangeBoundary] = {}
    candidate_bins = {range_idx: [root_bin] for range_idx in range(num_ranges)}
    while True:
        unresolved = {}
        for range_idx, bins in candidate_bins.items():
            target_bytes = Fraction(root_bin.bytes * range_idx, num_ranges)
            key_bin = bins[
                bisect_right(bins, target_bytes, key=lambda b: b.bytes_below) - 1
            ]
            boundary = _nearest_boundary(key_bin, target_bytes)
            if (
                abs(boundary.bytes_below - target_bytes) <= tolerance_bytes
                or key_bin.low == key_bin.high
            ):
                splitters[range_idx] = boundary
            else:
                unresolved[range_idx] = key_bin
        if not unresolved:
            return sorted(splitters.values())
        sub_bins = _refine_histogram(weights, sorted(set(unresolved.values())))
        candidate_bins = {
            range_idx: sub_bins[key_bin] for range_idx, key_bin in unresolved.items()
        }


def _nearest_boundary(key_bin: HistogramBin, target_bytes: Fraction) -> RangeBoundary:
    if 2 * (target_bytes - key_bin.bytes_below) <= key_bin.bytes:
        return RangeBoundary(key_bin.low, key_bin.bytes_below, key_bin.rows_below)
    return RangeBoundary(
        key_bin.high + 1,
        key_bin.bytes_below + key_bin.bytes,
        key_bin.rows_below + key_bin.rows,
    )


def _refine_histogram(
    weights: DataFrame, bins: list[HistogramBin]
) -> dict[HistogramBin, list[HistogramBin]]:
    """Split sorted, disjoint bins at evenly spaced probes, narrowing each sub-bin to its min and max key."""
    probes_per_bin = max(PROBES_PER_PASS // len(bins), 16)
    lows = [key_bin.low for key_bin in bins]
    highs = [key_bin.high for key_bin in bins]
    widths = [(key_bin.high - key_bin.low) // probes_per_bin + 1 for key_bin in bins]

    def lookup_by_bin(values: list[int]) -> Column:
        return F.get(_array_literal(values, _KEY_TYPE), "bracket")

    histogram_df = (
        weights.withColumn("bracket", _bisect_right(lows, F.col("key")) - 1)
        .filter(F.col("key") <= lookup_by_bin(highs))
        .groupBy(
            "bracket",
            F.call_function(
                "div", F.col("key") - lookup_by_bin(lows), lookup_by_bin(widths)
            ),
        )
        .agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    )
    sub_bins = defaultdict(list)
    for bin_idx, _, low, high, size, num_rows in sorted(histogram_df.collect()):
        key_bin = bins[bin_idx]
        previous = (
            sub_bins[key_bin][-1]
            if sub_bins[key_bin]
            else key_bin._replace(bytes=0, rows=0)
        )
        prefix_sums = (
            previous.bytes_below + previous.bytes,
            previous.rows_below + previous.rows,
        )
        sub_bins[key_bin].append(
            HistogramBin(int(low), int(high), *prefix_sums, size, num_rows)
        )
    return sub_bins


def _array_literal(values: Sequence[int], kind: str) -> Column:
    """Build an array of any length from a single literal, to keep query plans and generated code small."""
    numbers = F.regexp_extract_all(F.lit(" ".join(map(str, values))), F.lit(r"\S+"), 0)
    return numbers.cast(f"array<{kind}>")


def _bisect_right(bounds: Sequence[int], key: Column) -> Column:
    """Count the sorted bounds that are less than or equal to ``key``, using binary search."""

    def advance(position: Column, step: Column) -> Column:
        probe = F.get(_array_literal(bounds, _KEY_TYPE), position + step - 1)
        return F.when(probe <= key, position + step).otherwise(position)

    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(_array_literal(steps, "int"), F.lit(0), advance)
