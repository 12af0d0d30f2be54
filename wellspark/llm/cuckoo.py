"""A cuckoo filter: a small set of fingerprints that supports deletion."""

from __future__ import annotations

import random

_SLOTS = 4
_MASK = (1 << 64) - 1


class Full(Exception):
    """No free slot was found for a fingerprint; the filter has to grow."""


class CuckooFilter:
    """Holds 64-bit keys as 16-bit fingerprints in one of two places each.

    ``key in f`` can be true for a key that was never added (about one in 8,000), but
    is never false for one that was.  Only keys that were added may be removed.
    """

    def __init__(self, capacity: int, seed: int = 0):
        self.places = 1 << max(1, (int(capacity / _SLOTS / 0.9)).bit_length())
        self._slots: list[list[int]] = [[] for _ in range(self.places)]
        self._random = random.Random(seed)

    def _find(self, key: int) -> tuple[int, int]:
        return (key >> 48) or 1, key & (self.places - 1)

    def _other(self, place: int, print_: int) -> int:
        return (place ^ (print_ * 0x5BD1E995 & _MASK)) & (self.places - 1)

    def __contains__(self, key: int) -> bool:
        print_, place = self._find(key)
        return print_ in self._slots[place] or print_ in self._slots[self._other(place, print_)]

    def add(self, key: int) -> None:
        print_, place = self._find(key)
        for at in (place, self._other(place, print_)):
            if len(self._slots[at]) < _SLOTS:
                self._slots[at].append(print_)
                return
        for _ in range(500):  # push another fingerprint to its second place
            slots = self._slots[place]
            k = self._random.randrange(_SLOTS)
            slots[k], print_ = print_, slots[k]
            place = self._other(place, print_)
            if len(self._slots[place]) < _SLOTS:
                self._slots[place].append(print_)
                return
        raise Full

    def remove(self, key: int) -> None:
        print_, place = self._find(key)
        for at in (place, self._other(place, print_)):
            if print_ in self._slots[at]:
                self._slots[at].remove(print_)
                return
        raise KeyError(key)
