"""The seeded hash that orders rows for the split and picks cells for resampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: str, value: Column) -> Column:
    """``h(seed, x)``: the first 15 hex digits of SHA-256 of ``seed:x`` as a BIGINT.

    Fifteen hex digits are 60 bits, so the number is never negative.  A NULL ``x``
    is hashed as the empty string.  The value depends only on the text, never on
    partitioning or on the order of rows.
    """
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(value.cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")
