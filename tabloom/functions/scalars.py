"""Scalar column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with ties to even, as NumPy does: rint(x * 10^d) / 10^d."""
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def trim_spaces(col: Column) -> Column:
    """Strip U+0020 spaces (not tabs or other white space) at both ends."""
    return F.trim(col)
