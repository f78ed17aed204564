"""A counting quotient filter over 64-bit fingerprints (Pandey, Bender, Johnson and Patro, 2017).

A fingerprint's high bits (the quotient) select its home slot, and only the low bits (the remainder) are stored.
Remainders with the same quotient form a sorted run that starts at the home slot or the next free slot after it. Two
bit vectors mark occupied quotients and run ends: the k-th run belongs to the k-th occupied quotient.

Full fingerprints can therefore be recovered in sorted order, so any number of filters can be merged losslessly, like
sorted lists, into a filter sized for the result. Filters are bulk-loaded and immutable.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from docketry.llm.batches import find_run_offsets

_MAX_LOAD = 0.95


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of fingerprints. Counts above 1 are stored in the slot after the remainder, flagged in `counters`."""

    occupieds: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray | None = None
    ) -> CountingQuotientFilter:
        """Build a filter from fingerprints and their `counts` (1 each by default), summing the counts of duplicates."""
        # The stable sort detects presorted runs and merges them.
        order = np.argsort(fingerprints, kind="stable")
        first_indices = find_run_offsets(fingerprints[order])[:-1]
        counts = np.add.reduceat(
            np.ones_like(fingerprints) if counts is None else counts[order],
            first_indices,
        )
        fingerprints = fingerprints[order[first_indices]]
        widths = 1 + (counts > 1)

        n_quotients = 2 ** max(int(widths.sum() / _MAX_LOAD).bit_length(), 3)
        quotients, remainders = np.divmod(fingerprints, np.uint64(2**64 // n_quotients))
        quotients = quotients.astype(np.int64)
        packed_offsets = np.cumsum(widths) - widths
        slot_indices = packed_offsets + np.maximum.accumulate(
            quotients - packed_offsets
        )

        n_slots = (slot_indices + widths).max(initial=0)
        cqf = cls(
            np.zeros(n_quotients, bool),
            *np.zeros((2, n_slots), bool),
            np.zeros(n_slots, np.uint64),
        )
        cqf.occupieds[quotients] = True
        cqf.run_ends[
            (slot_indices + widths - 1)[find_run_offsets(quotients)[1:] - 1]
        ] = True
        cqf.counters[slot_indices[counts > 1] + 1] = True
        cqf.slots[slot_indices], cqf.slots[cqf.counters] = (
            remainders,
            counts[counts > 1],
        )
        return cqf

    @classmethod
    def merge(cls, filters: Iterable[CountingQuotientFilter]) -> CountingQuotientFilter:
        """Merge one or more filters of any size into a new filter, summing their counts."""
        return cls.of(*map(np.concatenate, zip(*(cqf.items() for cqf in filters))))

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupieds)[
            np.cumsum(self.run_ends) - self.run_ends
        ]
        # Slots before the next run's home slot are empty.
        slot_indices = np.flatnonzero(
            (np.arange(len(self.slots)) >= quotients) & ~self.counters
        )
        counts = np.ones(len(self.slots), np.uint64)
        counts[np.flatnonzero(self.counters) - 1] = self.slots[self.counters]
        high_bits = quotients[slot_indices].astype(np.uint64) * np.uint64(
            2**64 // len(self.occupieds)
        )
        return high_bits + self.slots[slot_indices], counts[slot_indices]

    def to_bytes(self) -> bytes:
        """Serialize the filter as the quotient and slot counts, followed by the slots and the three bit vectors."""
        header = np.array([len(self.occupieds), len(self.slots)], "<u8")
        flags = np.packbits(
            np.concatenate([self.occupieds, self.run_ends, self.counters])
        )
        return header.tobytes() + self.slots.astype("<u8").tobytes() + flags.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        """Deserialize a filter written by `to_bytes`."""
        n_quotients, n_slots = np.frombuffer(data, "<u8", 2).tolist()
        flags = np.unpackbits(
            np.frombuffer(data, np.uint8, offset=16 + 8 * n_slots),
            count=n_quotients + 2 * n_slots,
        )
        bit_vectors = np.split(flags.view(bool), [n_quotients, n_quotients + n_slots])
        return cls(*bit_vectors, np.frombuffer(data, "<u8", n_slots, 16))
