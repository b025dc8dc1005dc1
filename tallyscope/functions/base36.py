"""Reproducible random tokens: uniform 72-bit integers written in lower-case base 36.

Randomness comes from ``md5`` of (seed, row key, position), so a token depends only on its
inputs and never on partitioning or row order, unlike ``rand()``.

``conv`` works on 64-bit values, so a 72-bit number is converted in two parts, split at 36^8.
As 36^8 is 2^16 * 9^8, the upper part is the number's first 56 bits divided by 9^8, and the lower
part is the remainder followed by the last 16 bits: BIGINT arithmetic throughout, no DECIMAL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_16 = 2**16
NINE_POW_8 = 9**8  # 36^8 / 2^16


def digest(seed: int, key: Column, tag: str, position: Column | None = None) -> Column:
    parts = [F.lit(str(seed)), F.lit(tag), key.cast("string")]
    if position is not None:
        parts.append(position.cast("string"))
    return F.md5(F.concat_ws(":", *parts))


def uniform_below(hex_digest: Column, n: int) -> Column:
    """Integer in [0, n) from the first 60 bits of a hex digest (bias below 2^-50 for small n)."""
    return F.pmod(F.conv(F.substring(hex_digest, 1, 15), 16, 10).cast("decimal(20,0)"), F.lit(n)).cast("int")


def token_72bit(hex_digest: Column) -> Column:
    """Base-36 text of the 72-bit integer taken from the first 18 hex digits of a digest."""
    first = F.conv(F.substring(hex_digest, 1, 14), 16, 10).cast("bigint")
    last = F.conv(F.substring(hex_digest, 15, 4), 16, 10).cast("bigint")
    upper = F.call_function("div", first, F.lit(NINE_POW_8))
    lower = first % F.lit(NINE_POW_8) * F.lit(TWO_POW_16) + last
    upper_text = F.conv(upper.cast("string"), 10, 36)
    lower_text = F.conv(lower.cast("string"), 10, 36)
    text = F.when(first < NINE_POW_8, lower_text).otherwise(F.concat(upper_text, F.lpad(lower_text, 8, "0")))
    return F.lower(text)
