"""Exact arithmetic on counts and digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fifteen hexadecimal digits are 60 bits, so they always fit in a signed 64-bit integer.
_WORD_DIGITS = 15


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Return ``dividend / divisor`` rounded up. Integer arithmetic avoids precision loss on large byte counts."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend, divisor) + (dividend % divisor > 0).cast(
        "int"
    )


def digest_word(hex_digest: Column, index: int = 0) -> Column:
    """Extract a 60-bit word from a hex digest, as a decimal wide enough to sum over any table without overflow."""
    digits = F.substring(hex_digest, index * _WORD_DIGITS + 1, _WORD_DIGITS)
    return F.conv(digits, 16, 10).cast("bigint").cast("decimal(28,0)")
