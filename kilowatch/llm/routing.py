"""Multi-level shuffle routing to any number of buckets with bounded fan-out.

If every input slice sent a packed row to every bucket, the shuffle row count would be quadratic in corpus size,
since both the slice and bucket counts grow with it. Instead, each slice splits the hash range into a few partitions.
Each relay merges a bounded portion of one partition and splits it again, until each partition is a single bucket.
"""

import math
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowatch.llm.arrays import assign_buckets


@dataclass(frozen=True)
class Level:
    """Shuffle level ``number`` of ``levels``, after which hashes are split into ``fan_out ** number`` partitions."""

    fan_out: int
    levels: int
    number: int = 1

    @classmethod
    def first(cls, num_buckets: int, max_fan_out: int) -> "Level":
        """Return the first level of the shallowest routing tree with at least ``num_buckets`` buckets."""
        levels = next(depth for depth in count(1) if max_fan_out**depth >= num_buckets)
        return cls(math.ceil(num_buckets ** (1 / levels) - 1e-9), levels)

    @property
    def is_last(self) -> bool:
        return self.number == self.levels

    def next(self) -> "Level":
        return replace(self, number=self.number + 1)

    def parts(self, hashes: np.ndarray, parent_partition: int = 0) -> np.ndarray:
        """Return each hash's partition id under ``parent_partition``. Sorted hashes from that parent give sorted ids."""
        return (
            parent_partition * self.fan_out
            + assign_buckets(hashes, self.fan_out**self.number) % self.fan_out
        )

    def relay(self, partition_col: str, sender: Column) -> Column:
        """Select one of a partition's relays by hashing ``sender``. A partition has as many relays as buckets."""
        num_relays = self.fan_out ** (self.levels - self.number)
        return F.col(partition_col).cast("long") * num_relays + F.pmod(
            F.xxhash64(sender), F.lit(num_relays)
        )
