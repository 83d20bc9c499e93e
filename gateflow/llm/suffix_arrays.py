"""Suffix arrays in linear time by grouping suffixes by their Lyndon prefixes."""

from __future__ import annotations

from collections import Counter


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes in lexicographic order.

    ``text`` ends with a symbol that is smaller than all others.

    Suffixes are first grouped by one symbol.  The groups are then taken in
    descending order.  Each member points to the last suffix before it in a
    smaller group; that one's prefix grows by the member's, so it moves to a
    new group right above its old one (the more members point to it, the
    higher).  In the end, each group holds the suffixes with one longest
    Lyndon prefix.  Since a suffix goes on, after this prefix, with the next
    smaller suffix, one pass over the order so far then emits each group's own
    order.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)  # a group is a slice of it
    place = [0] * n
    group = [0] * n  # where the group of each suffix starts
    size = [0] * n
    start = 0
    for at, i in enumerate(order):
        if text[i] != text[order[start]]:
            start = at
        place[i] = at
        group[i] = start
        size[start] += 1

    before = [-1] * n
    end = n
    while end:
        start = group[order[end - 1]]
        members = order[start:end]
        members.sort()
        grown = []
        for i in members:
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = before[p]
            before[i] = p
            if p >= 0:
                grown.append(p)
        times = Counter(grown) if len(set(grown)) < len(grown) else None
        for repeats in sorted(set(times.values()), reverse=True) if times else (1,):
            moved = [p for p, t in times.items() if t == repeats] if times else grown
            for p in moved:
                g = group[p]
                size[g] -= 1
                last = g + size[g]
                other, at = order[last], place[p]
                order[at], place[other] = other, at
                order[last], place[p] = p, last
            starts = [group[p] + size[group[p]] for p in moved]
            for p, g in zip(moved, starts, strict=True):
                group[p] = g
                size[g] += 1
        end = start

    free = list(range(n))  # next free place of the group that starts here
    emitted = [False] * n
    order[0] = n - 1
    emitted[n - 1] = True
    for at in range(n):
        i = order[at] - 1
        while i >= 0 and not emitted[i]:
            g = group[i]
            order[free[g]] = i
            free[g] += 1
            emitted[i] = True
            i = before[i]
    return order
