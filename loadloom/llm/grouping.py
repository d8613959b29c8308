"""Array group-by on uniformly distributed 64-bit keys, with minimal random memory access."""

from typing import NamedTuple

import numpy as np


class Groups(NamedTuple):
    """Sorted, distinct ``keys``, with ``order`` listing their original indices group by group."""

    keys: np.ndarray
    order: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "Groups":
        """Group equal keys, keeping indices in ascending order within each group.

        Packing each key's leading bits with its index and sorting directly is several times faster
        than an argsort. Rare collisions on those bits are resolved afterwards by a stable sort.
        """
        index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
        varying_bits = int(keys.min() ^ keys.max()).bit_length() if len(keys) else 0
        packed = keys << np.uint64(64 - max(varying_bits, 1))
        packed &= ~index_mask
        packed |= np.arange(len(keys), dtype=np.uint64)
        packed.sort()
        packed &= index_mask
        order = packed.view(np.int64)
        sorted_keys = keys.take(order)
        if (sorted_keys[1:] < sorted_keys[:-1]).any():
            permutation = np.argsort(sorted_keys, kind="stable")
            order = order.take(permutation)
            sorted_keys = sorted_keys.take(permutation)
        is_group_start = np.ones(len(keys), bool)
        np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_group_start[1:])
        starts = np.flatnonzero(is_group_start)
        return cls(sorted_keys.take(starts), order, starts)

    def sizes(self) -> np.ndarray:
        """Return the number of elements in each group."""
        return np.diff(self.starts, append=len(self.order))

    def firsts(self) -> np.ndarray:
        """Return the original index of each group's first element."""
        return self.order.take(self.starts)

    def arranged(self, values: np.ndarray) -> np.ndarray:
        """Reorder per-element values into group order, as expected by :meth:`sums`."""
        return _downcast_counts(values).take(self.order)

    def sums(self, grouped_values: np.ndarray) -> np.ndarray:
        """Sum the integer values in each group."""
        if not len(grouped_values):
            return np.zeros(0, np.int64)
        prefix_sums = np.cumsum(grouped_values, dtype=np.int64)
        return np.diff(
            prefix_sums.take(self.starts[1:] - 1), prepend=0, append=prefix_sums[-1]
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Scatter each group's value to all of its elements, in their original order."""
        repeated = np.repeat(_downcast_counts(values), self.sizes())
        result = np.empty_like(repeated)
        result[self.order] = repeated
        return result

    def at_firsts(self, values: np.ndarray) -> np.ndarray:
        """Scatter each group's value to its first element, leaving all other elements 0."""
        values = _downcast_counts(values)
        result = np.zeros(len(self.order), values.dtype)
        result[self.firsts()] = values
        return result


def _downcast_counts(values: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest dtype that holds them, so that more fit in the CPU cache."""
    if values.dtype.kind != "i":
        return values
    return values.astype(np.min_scalar_type(values.max(initial=0)))
