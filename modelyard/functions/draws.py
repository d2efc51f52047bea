"""Deterministic pseudorandom numbers derived from a hash of the row key.

``rand`` depends on a row's partition and position, so its values change with the file layout and
can change on task retry. These values are stable in both cases.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.expressions import ColumnOrName

_MANTISSA_BITS = 53


@dataclass(frozen=True)
class KeyedRandom:
    """Reproducible random samples per ``key``. Different salts give independent samples."""

    key: Sequence[ColumnOrName]
    seed: int

    def bits(self, salt: str) -> Column:
        """Return 64 random bits as a signed long."""
        return F.xxhash64(F.lit(f"{self.seed}:{salt}"), *self.key)

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly from the half-open interval ``[low, high)``."""
        mantissa = F.shiftrightunsigned(self.bits(salt), 64 - _MANTISSA_BITS)
        return low + mantissa * ((high - low) / 2**_MANTISSA_BITS)

    def bernoulli(self, salt: str, probability: Column | float) -> Column:
        """Return 1 with the given probability, else 0; null if the probability is null."""
        return (self.uniform(salt) < probability).cast("int")

    def choice(self, salt: str, num_options: int) -> Column:
        """Sample an integer uniformly from 0 to ``num_options - 1``, inclusive."""
        return F.pmod(self.bits(salt), F.lit(num_options))

    def exponential(self, salt: str, mean: float) -> Column:
        """Sample from an exponential distribution."""
        return -mean * F.log1p(-self.uniform(salt))

    def normal(self, salt: str, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(self.exponential(f"{salt} radius", 2.0))
        angle = self.uniform(f"{salt} angle", 0.0, 2 * math.pi)
        return mean + stddev * radius * F.cos(angle)

    def poisson(self, salt: str, mean: float) -> Column:
        """Sample from a Poisson distribution by inverting its CDF."""
        counts = range(math.ceil(mean + 10 * math.sqrt(mean) + 10))
        pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts)
        sample = self.uniform(salt)
        lower_bounds = F.filter(
            F.lit(list(accumulate(pmf))), lambda bound: bound <= sample
        )
        return F.size(lower_bounds).cast("long")
