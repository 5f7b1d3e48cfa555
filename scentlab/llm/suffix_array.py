"""Suffix array by linear grouping: suffixes are grouped by their longest Lyndon prefix, without renaming.

First phase: groups start from the first symbol. From the highest group down, every member points to the
nearest earlier suffix in a lower group. Suffixes pointed to are extended by the group's prefix: they leave
their group for a new one just above it, those pointed to more often further up. At the end each group holds
the suffixes of one Lyndon prefix. Second phase: from the lowest suffix up, the suffixes before it along the
pointers take the next free places of their groups.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in lexicographic order. The last symbol must be smaller than all others."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    first = np.searchsorted(ranked, ranked, side="left")
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    group = np.empty(n, np.int64)
    group[order] = first
    members, place, group = order.tolist(), place.tolist(), group.tolist()
    end = np.searchsorted(ranked, np.arange(int(ranked[-1]) + 2), side="left")
    last = [0] * n  # last place of the group that starts here
    for a, b in zip(end, end[1:]):
        if b > a:
            last[a] = int(b) - 1
    lower = [-1] * n  # nearest earlier suffix in a lower group
    jump = [-1] * n  # the same, moved on as lower groups are reached

    top = n - 1
    while top > 0:
        start = group[members[top]]
        current = sorted(members[start : top + 1])
        for i in current:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = jump[j]
            lower[i] = jump[i] = j
            k = i - 1
            while k > j:  # shorten the way for those that come later
                jump[k], k = j, jump[k]
        pointed = Counter([lower[i] for i in current])
        pointed.pop(-1, None)
        by_number: dict[int, list[int]] = defaultdict(list)
        for j, number in pointed.items():
            by_number[number].append(j)
        for number in sorted(by_number, reverse=True):
            old_last: dict[int, int] = {}
            for j in by_number[number]:
                g = group[j]
                at = last[g]
                old_last.setdefault(g, at)
                other, here = members[at], place[j]
                members[at], members[here] = j, other
                place[j], place[other] = at, here
                last[g] = at - 1
            starts = {g: last[g] + 1 for g in old_last}
            for j in by_number[number]:
                group[j] = starts[group[j]]
            for g, s in starts.items():
                last[s] = old_last[g]
        top = start - 1

    result = [-1] * n
    free = list(range(n))
    placed = bytearray(n)
    result[0] = n - 1
    placed[n - 1] = 1
    for at in range(n):
        j = result[at] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            result[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = lower[j]
    return np.array(result, np.int64)
