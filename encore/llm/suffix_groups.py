"""Suffix arrays by groups of suffixes with a common Lyndon prefix.

Suffixes are first grouped by their first symbol. Groups are then taken from
the largest down. Each suffix of a group points to the nearest earlier suffix
of a smaller group, and those it points to move up behind their own group: a
suffix that is followed by something large is larger than its peers. In the
end every group shares its longest Lyndon prefix. A last pass from the
smallest suffix up emits the order inside the groups. Nothing is renamed and
sorted again, as recursive constructions do.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``symbols`` (integers), smallest suffix
    first. A suffix that another begins with is smaller than that one."""
    count = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    begins = np.searchsorted(ranked, ranked)
    group = np.empty(count, dtype=np.int64)  # where each suffix's group begins in the order
    group[order] = begins
    place = np.empty(count, dtype=np.int64)
    place[order] = np.arange(count)
    return np.array(_emit(*_group(order.tolist(), group.tolist(), place.tolist())), dtype=np.int64)


def _group(order: list[int], group: list[int], place: list[int]) -> tuple[list[int], list[int]]:
    """Refine first-symbol groups to Lyndon-prefix groups. Returns each
    suffix's group and its previous smaller suffix (-1: none)."""
    smaller = [-1] * len(order)
    ends = {start: at for at, start in enumerate(map(group.__getitem__, order))}
    end = len(order) - 1
    while end >= 0:
        start = group[order[end]]
        members = order[start : end + 1]
        if len(members) > 1:
            members.sort()
        pointed = []
        for suffix in members:
            before = suffix - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                pointed.append(before)
        if len(pointed) == 1:
            rising = [pointed]
        else:
            times = Counter(pointed)
            by_times = defaultdict(list)
            for suffix, n in times.items():
                by_times[n].append(suffix)
            rising = [by_times[n] for n in sorted(by_times, reverse=True)]
        for suffixes in rising:
            # Move them to the end of their groups, then make those ends groups.
            moved = {}
            for suffix in suffixes:
                old = group[suffix]
                last = moved.get(old, ends[old])
                at, other = place[suffix], order[last]
                order[at], order[last] = other, suffix
                place[other], place[suffix] = at, last
                moved[old] = last - 1
            for old, last in moved.items():
                if last >= old:
                    new, stop = last + 1, ends[old]
                    for at in range(new, stop + 1):
                        group[order[at]] = new
                    ends[new], ends[old] = stop, last
        end = start - 1
    return group, smaller


def _emit(group: list[int], smaller: list[int]) -> list[int]:
    """The order of all suffixes. Two suffixes of one group differ first in
    what follows their common prefix, which is a smaller suffix and so has its
    place already."""
    count = len(group)
    order, free, placed = [-1] * count, list(range(count)), [False] * count
    following = count
    at = -1
    while True:
        suffix = following - 1
        while suffix >= 0 and not placed[suffix]:
            start = group[suffix]
            order[free[start]] = suffix
            free[start] += 1
            placed[suffix] = True
            suffix = smaller[suffix]
        at += 1
        if at == count:
            return order
        following = order[at]
