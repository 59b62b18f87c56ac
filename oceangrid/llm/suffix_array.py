"""Suffix arrays by linear grouping."""

from __future__ import annotations

import numpy as np


def suffix_array(text: list[int]) -> np.ndarray:
    """The start of every suffix of `text`, in the order of the suffixes.

    First, suffixes are put in groups that share their Lyndon prefix (the
    longest Lyndon word they start with), the groups in order of that word.
    All start grouped by their first symbol. Groups are taken from the highest
    down; by then their words are final. Each member points to the nearest
    suffix before it that is smaller, and that suffix's word grows by the
    group's word once for each pointer, so it moves to a group just above its
    own. Second, the sorted order comes out in one pass: every sorted suffix
    in turn lets those that end their Lyndon prefix right before it take the
    next place in their group. Nothing is renamed or sorted again.
    """
    count = len(text)
    symbols = {symbol: k for k, symbol in enumerate(sorted(set(text)))}
    group = [symbols[symbol] for symbol in text]
    members: list[list[int]] = [[] for _ in symbols]
    for at, k in enumerate(group):
        members[k].append(at)
    # neighbours in the order of the groups
    lower, upper = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
    settled = bytearray(count)
    smaller = [-1] * count
    descending = []
    current = len(symbols) - 1
    while current >= 0:
        own = [at for at in members[current] if group[at] == current]
        descending.append(own)
        if len(own) == 1:  # by far the most frequent: no need to count pointers
            at = own[0]
            settled[at] = 1
            before = at - 1
            while before >= 0 and settled[before]:
                before = smaller[before]
            smaller[at] = before
            if before >= 0:
                old, new = group[before], len(members)
                group[before] = new
                members.append([before])
                above = upper[old]
                lower.append(old)
                upper.append(above)
                lower[above] = upper[old] = new
            current = lower[current]
            continue
        own.sort()
        for at in own:
            settled[at] = 1
        pointers: dict[int, int] = {}
        for at in own:
            before = at - 1
            while before >= 0 and settled[before]:
                before = smaller[before]
            smaller[at] = before
            if before >= 0:
                pointers[before] = pointers.get(before, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for at, times in pointers.items():
            moved.setdefault((times, group[at]), []).append(at)
        for times, old in sorted(moved, reverse=True):  # more copies of the word stand higher
            new, above = len(members), upper[old]
            members.append(moved[times, old])
            for at in members[new]:
                group[at] = new
            lower.append(old)
            upper.append(above)
            lower[above] = upper[old] = new
        current = lower[current]
    place = [0] * len(members)
    filled = 0
    for own in reversed(descending):
        if own:
            place[group[own[0]]] = filled
            filled += len(own)
    result = [0] * count
    start, floor, done = count, -1, 0
    while True:
        at = start - 1
        while at != floor:
            k = group[at]
            result[place[k]] = at
            place[k] += 1
            at = smaller[at]
        if done == count:
            return np.array(result, dtype=np.int64)
        start = result[done]
        floor = smaller[start]
        done += 1
