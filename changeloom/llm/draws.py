"""Pseudorandom numbers that are deterministic across runs and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def uniform(*keys: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1), determined only by `keys`."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)
