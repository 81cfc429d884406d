"""Deterministic random sampling.

Each value is derived from a hash of the seed, a salt and the row's key columns. Unlike `rand`, it
does not depend on row order or partitioning, so a retried task produces the same values.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from acequia.domain import DEFAULT_SEED

MANTISSA_BITS = 53


@dataclass(frozen=True)
class DeterministicRandom:
    """Per-row random values keyed by the `identity` columns. Different salts give independent values."""

    identity: Sequence[str] = ("row_id",)
    seed: int = DEFAULT_SEED

    def uniform(self, salt: str) -> Column:
        """Sample uniformly from [0, 1)."""
        # xxhash64 skips nulls, so add null flags to distinguish (1, null) from (null, 1).
        hash_inputs = [
            expr for name in self.identity for expr in (F.col(name), F.isnull(name))
        ]
        row_hash = F.xxhash64(F.lit(self.seed), F.lit(salt), *hash_inputs)
        return F.shiftrightunsigned(row_hash, 64 - MANTISSA_BITS) / float(
            2**MANTISSA_BITS
        )

    def between(self, salt: str, low: Column, high: Column) -> Column:
        """Sample uniformly between `low` and `high`."""
        return low + self.uniform(salt) * (high - low)

    def integer(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Sample an integer uniformly from `low` to `high`, inclusive."""
        return (low + F.floor(self.uniform(salt) * (high - low + 1))).cast("int")

    def element(self, salt: str, options: Column) -> Column:
        """Sample one element uniformly from an array."""
        return F.get(options, self.integer(salt, 0, F.array_size(options) - 1))

    def weighted(self, salt: str, probabilities: Mapping[str, float]) -> Column:
        """Sample a key of `probabilities`, weighted by its value. The values must sum to 1."""
        sample = self.uniform(salt)
        *options, last = probabilities
        cum_probs = accumulate(probabilities.values())
        return F.coalesce(
            *(
                F.when(sample < limit, option)
                for option, limit in zip(options, cum_probs)
            ),
            F.lit(last),
        )

    def normal(self, salt: str, stddev: float) -> Column:
        """Sample zero-mean Gaussian noise using the Box-Muller transform."""
        if stddev == 0:
            return F.lit(0.0)
        radius = F.sqrt(-2 * F.log(1 - self.uniform(f"{salt} radius")))
        return stddev * radius * F.cos(2 * math.pi * self.uniform(f"{salt} angle"))
