"""Suffix arrays by linear grouping.

Suffixes are first gathered in groups that share their Lyndon prefix, from the
greatest group down: a group extends the prefixes of the nearest smaller suffixes before its members, which splits these
suffixes' groups. One sweep over the finished groups then gives the order inside each of them.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in their order; a suffix comes before those it is a prefix of."""
    group, smaller = _lyndon_groups(text)
    return _order(group, smaller)


def _lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """The group of every suffix, named by the number of suffixes in lower groups, and the nearest smaller suffix before it (-1: none)."""
    n = len(text)
    members = sorted(range(n), key=text.__getitem__)
    place, group, ends, smaller = [0] * n, [0] * n, [0] * (n + 1), [-1] * n
    first = 0
    for at, i in enumerate(members):
        if text[i] != text[members[first]]:
            first = at
        place[i], group[i], ends[first] = at, first, at + 1
    top = n
    while top:
        low = group[members[top - 1]]
        followers: dict[int, int] = {}
        for i in sorted(members[low:top]) if top - low > 1 else members[low:top]:
            before = i - 1
            while before >= 0 and group[before] >= low:
                before = smaller[before]
            smaller[i] = before
            if before >= 0:
                followers[before] = followers.get(before, 0) + 1
        top = low
        for count in sorted(set(followers.values()), reverse=True):
            chosen = [p for p, c in followers.items() if c == count]
            old_ends = {}
            for p in chosen:
                g = group[p]
                last = ends[g] - 1
                old_ends.setdefault(g, last + 1)
                other, at = members[last], place[p]
                members[at], members[last] = other, p
                place[other], place[p] = at, last
                ends[g] = last
            starts = {g: ends[g] for g in old_ends}
            for p in chosen:
                group[p] = starts[group[p]]
            for g, end in old_ends.items():
                ends[starts[g]] = end
    return group, smaller


def _order(group: list[int], smaller: list[int]) -> list[int]:
    """Emit the suffixes: each one places those before it whose Lyndon prefix ends where it starts."""
    n = len(group)
    order, free, placed = [0] * n, list(range(n)), bytearray(n)
    for at in range(-1, n):
        i = (order[at] if at >= 0 else n) - 1
        while i >= 0 and not placed[i]:
            g = group[i]
            order[free[g]] = i
            free[g] += 1
            placed[i] = 1
            i = smaller[i]
    return order
