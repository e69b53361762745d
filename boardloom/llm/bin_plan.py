"""Bin packing of items given as a count for each size.

First, sets of two or three items are fixed wherever they provably dominate
every other way to fill the bin of their largest item: some optimal packing
contains them. Best fit packs what is left. Both work on counts, so their
cost depends on the number of sizes, not of items.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Run(NamedTuple):
    """Items of one size in neighbouring bins: ``each`` per bin from ``first_bin`` on, at ``offset``.

    They are the items whose rank among their size starts at ``first_rank``.
    """

    length: int
    first_rank: int
    first_bin: int
    each: int
    offset: int


class _Plan:
    def __init__(self, counts: np.ndarray):
        self.left, self.used = counts.copy(), np.zeros_like(counts)
        self.runs: list[Run] = []
        self.bins = 0

    def put(self, size: int, first_bin: int, bins: int, each: int, offset: int) -> None:
        self.runs.append(Run(size, int(self.used[size]), first_bin, each, offset))
        self.used[size] += bins * each
        self.left[size] -= bins * each

    def fix(self, *sizes: int) -> None:
        """Fill as many bins with these sizes as there are items for."""
        times = min(int(self.left[s]) // sizes.count(s) for s in sizes)
        offset = 0
        for size in sizes:
            self.put(size, self.bins, times, 1, offset)
            offset += size
        self.bins += times


def _dominating(left: np.ndarray, top: int, room: int) -> tuple[int, ...] | None:
    """What to pack with an item of size ``top`` so that no other choice is better, if that is provable.

    ``left`` counts the other items and ``room`` is what ``top`` leaves free.
    """
    fitting = np.flatnonzero(left[:room + 1])
    if not len(fitting):
        return ()
    best = int(fitting[-1])
    if best == room:
        return (best,)
    smallest = np.repeat(fitting[:3], np.minimum(left[fitting[:3]], 3))[:3]
    if len(smallest) < 2 or smallest[:2].sum() > room:
        return (best,)
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # Two more items fit at most: the widest partner for each size that may be the smaller of a pair.
    partner = fitting[np.maximum(np.searchsorted(fitting, room - fitting, "right") - 1, 0)]
    valid = (fitting + partner <= room) & (partner >= fitting) & ((partner > fitting) | (left[fitting] > 1))
    if not valid.any() or (fitting + partner)[valid].max() <= best:
        return (best,)
    left[best] -= 1
    beside = np.flatnonzero(left[:room - best + 1])
    left[best] += 1
    if len(beside) and fitting[valid].max() <= beside[-1]:
        return best, int(beside[-1])
    return None


def plan_bins(counts: np.ndarray, capacity: int) -> list[Run]:
    """Pack ``counts[size]`` items of each size from 1 to ``capacity`` into few bins."""
    plan = _Plan(counts)
    for size in range(capacity, 0, -1):
        while plan.left[size]:
            plan.left[size] -= 1
            others = _dominating(plan.left, size, capacity - size)
            plan.left[size] += 1
            if others is None:
                break
            plan.fix(size, *others)

    # Bins in use by the room they have left: first bin and number of neighbouring bins.
    free: dict[int, list[tuple[int, int]]] = {}
    rooms = np.zeros(capacity + 1, dtype=bool)
    for size in range(capacity, 0, -1):
        while n := int(plan.left[size]):
            fitting = np.flatnonzero(rooms[size:])
            if len(fitting):
                room = size + int(fitting[0])
                first, bins = free[room].pop()
                rooms[room] = bool(free[room])
            else:
                room, first, bins = capacity, plan.bins, -(-n // (capacity // size))
                plan.bins += bins
            each = min(room // size, n)
            full = min(bins, n // each)
            plan.put(size, first, full, each, capacity - room)
            for at, count, rest in ((first, full, room - each * size), (first + full, bins - full, room)):
                if count and rest:
                    free.setdefault(rest, []).append((at, count))
                    rooms[rest] = True
    return plan.runs
