"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho, Dietzfelbinger)."""

from dataclasses import dataclass
from itertools import count

import numpy as np

from webvane.llm.arrays import counts_to_offsets, mix64

KEYS_PER_BUCKET = 2
DISPLACEMENT_BATCH_SIZE = 32


@dataclass(frozen=True)
class PerfectHash:
    """Maps n known 64-bit keys to distinct slots in [0, n). Unknown keys get an arbitrary slot.

    Keys are grouped into small buckets. Each bucket stores the displacement that maps all its keys
    to free slots or, for a single-key bucket, the bitwise complement of the slot itself.
    """

    entries: np.ndarray
    size: int

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        if not len(keys) or len(np.unique(keys)) < len(keys):
            raise ValueError("A perfect hash needs one or more keys, all different.")
        entries = np.zeros(len(keys) // KEYS_PER_BUCKET + 1, np.int64)
        buckets = (keys % len(entries)).astype(np.int64)
        sizes = np.bincount(buckets, minlength=len(entries))
        grouped_keys = keys[np.argsort(buckets)]
        offsets = counts_to_offsets(sizes)
        is_free = np.ones(len(keys), bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            bucket_keys = grouped_keys[offsets[bucket] : offsets[bucket + 1]]
            entries[bucket], slots = _find_displacement(bucket_keys, is_free)
            is_free[slots] = False
        entries[sizes == 1] = ~np.flatnonzero(is_free)
        return cls(entries, len(keys))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        entries = self.entries[keys % len(self.entries)]
        return np.where(entries < 0, ~entries, _compute_slots(keys, entries, self.size))


def _compute_slots(
    keys: np.ndarray, displacements: np.ndarray, size: int
) -> np.ndarray:
    return (mix64(keys ^ mix64(displacements.astype(np.uint64))) % size).astype(
        np.int64
    )


def _find_displacement(keys: np.ndarray, is_free: np.ndarray) -> tuple[int, np.ndarray]:
    for start in count(0, DISPLACEMENT_BATCH_SIZE):
        slots = _compute_slots(
            keys,
            np.arange(start, start + DISPLACEMENT_BATCH_SIZE)[:, None],
            len(is_free),
        )
        for row in np.flatnonzero(is_free[slots].all(axis=1)):
            if len(set(slots[row].tolist())) == len(keys):
                return start + row, slots[row]
