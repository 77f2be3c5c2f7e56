"""A read-only map from 64-bit hashes to count tuples, stored as sorted arrays that workers memory-map."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from docmart.llm.support.arrays import assign_buckets, combine, factorize
from docmart.llm.support.mapped import ArrayStore


@dataclass(frozen=True)
class SortedHashTable:
    """A lookup table range-partitioned by hash into ``shards`` files. Shards listed in ``empty`` are not written.

    Each file holds its sorted keys and their dictionary-encoded tuples of ``width`` counts. There are few
    distinct tuples, so an entry takes nine or ten bytes without any quantisation.
    """

    folder: ArrayStore
    shards: int
    width: int
    empty: frozenset[int] = frozenset()

    def save(self, shard: int, keys: np.ndarray, counts: Sequence[np.ndarray]) -> None:
        order = np.argsort(keys)
        distinct, codes = factorize(combine(*[column + 1 for column in counts]))
        representative_indices = np.empty(len(distinct), np.int64)
        representative_indices[codes] = np.arange(len(codes))
        tuples = np.column_stack(
            [column[representative_indices] for column in counts]
        ).ravel()
        downcast_codes = codes[order].astype(np.min_scalar_type(len(distinct)))
        self.folder.write(
            str(shard), keys=keys[order], codes=downcast_codes, tuples=tuples
        )

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up ``keys`` and return entry ids, counts and an inverse index from each key to its result.

        Each stored key has a unique entry id. Missing keys get an id of -1 and zero counts.
        """
        # Sorting by the high bits, with each key's index packed into the low bits, is three times as fast as argsort.
        index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
        order = (
            np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64))
            & index_mask
        ).view(np.int64)
        keys = keys[order]
        is_new_key = np.append(True, keys[1:] != keys[:-1])
        inverse = np.empty(len(keys), np.int64)
        inverse[order], keys = np.cumsum(is_new_key) - 1, keys[is_new_key]

        shard_ids = assign_buckets(keys, self.shards)
        shard_bounds = np.append(
            np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(keys)
        ).tolist()
        entry_ids = np.full(len(keys), -1)
        counts = np.empty((len(keys), self.width), np.int64)
        for key_slice in map(slice, shard_bounds, shard_bounds[1:]):
            if (shard := int(shard_ids[key_slice.start])) not in self.empty:
                shard_data = self.folder.read(str(shard))
                positions = np.searchsorted(shard_data["keys"][:-1], keys[key_slice])
                entry_ids[key_slice] = np.where(
                    shard_data["keys"][positions] == keys[key_slice],
                    positions * self.shards + shard,
                    -1,
                )
                counts[key_slice] = (
                    shard_data["tuples"]
                    .reshape(-1, self.width)
                    .take(shard_data["codes"][positions], axis=0)
                )
        counts[entry_ids < 0] = 0
        return entry_ids, counts, inverse
