"""Exact decimal rounding of integer ratios.

Report ratios divide integers and round half up to one decimal. Working in whole tenths with integer arithmetic keeps
the results exact (no binary floating-point ties) and independent of the engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def tenths_half_up(num: Column, den: Column | int) -> Column:
    """round_half_up(num / den, 1) expressed in tenths, for num >= 0 and den > 0: floor((20*num + den) / (2*den))."""
    den_c = den if isinstance(den, Column) else F.lit(den)
    n = num.cast("long")
    d = den_c.cast("long")
    return F.floor((n * 20 + d) / (d * 2)).cast("long")


def tenths_to_decimal(tenths: Column, precision: int = 5) -> Column:
    """Whole tenths as DECIMAL(precision, 1)."""
    return (tenths.cast("decimal(38,0)") / F.lit(10)).cast(f"decimal({precision},1)")


def percent_tenths(part: Column, whole: Column) -> Column:
    """part * 100 / whole, half up to one decimal, in tenths."""
    return tenths_half_up(part.cast("long") * 100, whole)


def span_days_tenths(max_ms: Column, min_ms: Column) -> Column:
    """(max - min) milliseconds in days, half up to one decimal, in tenths."""
    return tenths_half_up(max_ms - min_ms, MS_PER_DAY)


def tenths_text(tenths: Column) -> Column:
    """Whole tenths as text with one decimal: 63 -> '6.3', 0 -> '0.0'."""
    return tenths_to_decimal(tenths, 38).cast("string")
