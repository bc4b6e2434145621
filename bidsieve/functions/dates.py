"""Date and time arithmetic on naive timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def calendar_features(ts: Column) -> dict[str, Column]:
    """Extract the year, month, quarter and day of the week (Monday is 0)."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "quarter": F.quarter(ts),
        "day_of_week": F.weekday(ts),
    }


def year_month(ts: Column) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return F.substring_index(ts.cast("date").cast("string"), "-", 2)


def month_index(ts: Column) -> Column:
    """Return a month index in which consecutive calendar months differ by 1."""
    return F.year(ts) * 12 + F.month(ts)


def epoch_day(ts: Column) -> Column:
    """Return the number of calendar days since 1970-01-01."""
    return F.unix_date(ts.cast("date")).cast("long")


def estimate_active_days(ts: Column) -> Column:
    """Return an aggregate estimating the days a group would span if spread uniformly at the same density.

    Counts 32 days per occupied 32-day bucket, or fewer if the dates are skewed by a burst. Skew is
    measured with two 256-day triangle waves offset by a quarter period: they average to zero over
    scattered dates, so the residual approximates the burst's share of the rows.
    """
    day = F.unix_date(ts.cast("date"))
    bucket_count = F.bit_count(
        F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(day, 5))
        )
    )
    triangle_waves = (
        F.abs((day + shift).bitwiseAND(255) - 128) - 64 for shift in (0, 64)
    )
    burst_share = sum(F.abs(F.sum(wave)) for wave in triangle_waves) / (
        64 * F.count("*")
    )
    return F.least(32 * bucket_count, F.try_divide(F.lit(64), burst_share**2)).cast(
        "int"
    )


def epoch_micros(ts: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00.

    ``timestamp_diff`` would convert through the session time zone and shift times that fall in a
    daylight-saving gap. Subtracting two ``TIMESTAMP_NTZ`` values avoids this.
    """
    elapsed = ts - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(19,6)") * 1_000_000).cast("long")


def full_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from start to end. This can be less than the calendar day difference."""
    return F.extract(F.lit("DAY"), end - start).cast("long")
