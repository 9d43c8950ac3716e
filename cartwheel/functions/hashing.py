"""Deterministic hashing used for reproducible splits, samples and noise.

Hashes depend only on a seed and a row key, never on row order or partitioning,
so a split or a sample is the same on every run and every cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed: int | str, key: Column) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<key>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def unit_fraction(seed: int | str, key: Column) -> Column:
    """The first 8 hex digits of the seeded MD5 as an unsigned integer over 2^32, in [0, 1)."""
    head = F.substring(seeded_md5(seed, key), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(4294967296.0)


def gaussian_noise(seed: int | str, key: Column, sd: float = 1.0) -> Column:
    """Reproducible N(0, sd^2) noise from two hash-derived uniforms (Box-Muller)."""
    u1 = (F.conv(F.substring(seeded_md5(seed, key), 1, 12), 16, 10).cast("double") + F.lit(0.5)) / F.lit(float(16**12))
    u2 = F.conv(F.substring(seeded_md5(seed, key), 13, 12), 16, 10).cast("double") / F.lit(float(16**12))
    return F.lit(sd) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)
