"""Minimal perfect hashes of terms, with the terms stored to verify every answer.

On each level a key takes a place that it shares with no other key left; keys
that do share one go on to the next level. A key's number is the count of taken
places before its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keys left after so many levels have equal hashes and are looked up by themselves.
LEVELS = 40
MIXERS = np.random.default_rng(1).integers(1, 1 << 63, LEVELS, dtype=np.uint64) | np.uint64(1)


def places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each hash falls on a level of ``size`` places."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * MIXERS[level]
    return ((mixed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Numbers 0 to n-1 for n terms; ``terms`` holds them in this order, ``before`` the taken places per level."""

    terms: pa.Array
    before: list[np.ndarray]

    @cached_property
    def rest(self) -> dict[bytes, int]:
        """The terms without a place on any level."""
        taken = int(self.before[-1][-1]) if self.before else 0
        return {t: taken + i for i, t in enumerate(self.terms[taken:].to_pylist())}

    def numbers(self, keys: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that aren't among the terms."""
        found = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, before in enumerate(self.before):
            at = places(hashes[left], level, len(before) - 1)
            taken = before[at + 1] > before[at]
            found[left[taken]] = before[at[taken]]
            left = left[~taken]
        stored = self.terms.take(pa.array(np.maximum(found, 0))) if len(self.terms) else keys
        same = pc.equal(stored, keys).to_numpy(zero_copy_only=False)
        found[~same] = -1
        for i in np.flatnonzero(found < 0) if self.rest else ():
            found[i] = self.rest.get(keys[i].as_py(), -1)
        return found


def perfect_hash(keys: pa.Array, hashes: np.ndarray) -> PerfectHash:
    """A perfect hash of distinct binary ``keys``, given a 64-bit hash of each."""
    left, order, before, taken = np.arange(len(keys)), [], [], 0
    while len(left) and len(before) < LEVELS:
        size = 2 * len(left)
        at = places(hashes[left], len(before), size)
        alone = np.bincount(at, minlength=size) == 1
        before.append(taken + np.concatenate([[0], np.cumsum(alone)]).astype(np.int32))
        placed = alone[at]
        order.append(left[placed][np.argsort(at[placed])])
        taken += int(placed.sum())
        left = left[~placed]
    return PerfectHash(keys.take(pa.array(np.concatenate([*order, left]).astype(np.int64))), before)
