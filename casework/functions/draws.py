"""Seeded random draws that do not depend on partitioning.

A draw hashes (seed, salt, key). The same seed and key always give the same
value, whichever task computes it, so reruns after executor loss and runs
with a different partition count agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 1 << 53


def unit(seed: int, salt: str, *keys: Column) -> Column:
    """A uniform double in the open interval (0, 1)."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *keys)
    return (F.pmod(h, F.lit(_BITS)) + F.lit(0.5)) / F.lit(float(_BITS))


def uniform_int(seed: int, salt: str, low: int, high: int, *keys: Column) -> Column:
    """A uniform integer in low..high inclusive."""
    span = high - low + 1
    return (F.lit(low) + F.floor(unit(seed, salt, *keys) * F.lit(span))).cast("int")


def pick(seed: int, salt: str, values: tuple, *keys: Column) -> Column:
    """One of ``values`` with equal chance."""
    idx = uniform_int(seed, salt, 1, len(values), *keys)
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def standard_normal(seed: int, salt: str, *keys: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = unit(seed, f"{salt}:u1", *keys)
    u2 = unit(seed, f"{salt}:u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
