"""Deterministic pseudo-random column expressions.

Each draw is a hash of the seed, the draw name and the row number, so it does not depend on how rows
are partitioned or on which executor computes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RandomDraws:
    """Generates independent random values per row. Within a row, draws with the same name use the same hash."""

    seed: str
    row_number: Column

    def _bits(self, name: Column | str) -> Column:
        return F.xxhash64(F.lit(self.seed), F.lit(name), self.row_number)

    def integer(self, name: Column | str, min_value: int, max_value: int) -> Column:
        """Return a uniformly distributed integer between ``min_value`` and ``max_value``, inclusive."""
        return F.pmod(self._bits(name), F.lit(max_value - min_value + 1)) + min_value

    def one_of(self, name: str, values: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(values)), self.integer(name, 0, len(values) - 1).cast("int")
        )

    def beginning_of(
        self, name: str, items: Column, min_size: int, max_size: int
    ) -> Column:
        """Return an array prefix with a random length between ``min_size`` and ``max_size``."""
        return F.slice(items, 1, self.integer(name, min_size, max_size).cast("int"))

    def some_of(
        self, name: str, values: Sequence[str], min_size: int, max_size: int
    ) -> Column:
        """Sample ``min_size`` to ``max_size`` values without replacement, in random order."""
        keyed_values = [
            F.struct(
                self._bits(f"{name}:{value}").alias("lot"), F.lit(value).alias("value")
            )
            for value in values
        ]
        return self.beginning_of(
            name, F.sort_array(F.array(*keyed_values))["value"], min_size, max_size
        )
