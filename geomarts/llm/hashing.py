"""64-bit hashes of many substrings at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
# Odd multipliers of the mixing steps.
FACTORS = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each number over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * FACTORS[0]
    x = (x ^ (x >> np.uint64(27))) * FACTORS[1]
    return x ^ (x >> np.uint64(31))


def sorted_within(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Order by group (from 0 on), then by value. Takes a third of the time of np.lexsort."""
    order = np.argsort(value)
    group = group[order]
    return order[np.argsort(group.astype(np.min_scalar_type(group.max(initial=0))), kind="stable")]


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Substrings:
    """Hashes of any substrings of ``data``, from one running sum of byte * base^place.

    The base is odd, so a difference of two sums can be shifted back to place 0.
    """

    def __init__(self, data: np.ndarray):
        terms = (data + np.uint64(1)) * _powers(_BASE, len(data))
        self._total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self._back = _powers(pow(_BASE, -1, 1 << 64), len(data))

    def hash(self, starts, ends) -> np.ndarray:
        """Hash of each data[start:end]; the arguments are arrays or slices of the places."""
        return mix((self._total[ends] - self._total[starts]) * self._back[starts])
