"""Repeatable row sampling keyed by a text id.

A row is kept when a hash of ``'<seed>:<id>'`` falls in the first
``round(fraction × 10,000)`` of 10,000 buckets. The choice depends only on
the id and the seed, so it is the same on every run, on every cluster layout,
and for every row that shares the id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sample_bucket(key: Column | str, seed: int) -> Column:
    """The first 8 hex digits of ``md5('<seed>:<key>')`` as an unsigned integer, modulo 10,000."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    return F.pmod(F.conv(digest.substr(1, 8), 16, 10).cast("long"), F.lit(BUCKETS))


def sampled(key: Column | str, fraction: float, seed: int) -> Column:
    """True for the rows of a repeatable ``fraction`` sample."""
    return sample_bucket(key, seed) < F.lit(int(round(fraction * BUCKETS)))
