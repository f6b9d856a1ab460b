"""Suffix sorting in linear time by groups of equal Lyndon prefixes."""

from __future__ import annotations

from collections import defaultdict


def lyndon_groups(text: list[int]) -> tuple[list[int], list[int]]:
    """For each suffix the start of its group in suffix order, and the last
    suffix before it that lies in a lower group (-1: none).

    A group holds the suffixes that share their longest Lyndon prefix.  All
    begin in the group of their first symbol.  From the highest group down,
    each finished group's prefix is appended to the suffixes its members point
    back to, which then rise to the top of their old group: the more often it
    was appended, the higher.
    """
    order = sorted(range(len(text)), key=text.__getitem__)
    group, place, before, end_of = [0] * len(text), [0] * len(text), [-1] * len(text), {}
    start = last = -1
    for at, s in enumerate(order):
        if text[s] != last:
            start, last = at, text[s]
        group[s], place[s], end_of[start] = start, at, at + 1
    end = len(text)
    while end:
        start = group[order[end - 1]]
        members = order[start:end]
        if len(members) > 1:
            members.sort()
        times = {}
        for s in members:
            p = s - 1
            while p >= 0 and group[p] >= start:
                p = before[p]
            before[s] = p
            if p >= 0:
                times[p] = times.get(p, 0) + 1
        rising = defaultdict(list)
        for p, n in times.items():
            rising[group[p], n].append(p)
        # The most often extended take the top places first.
        for (old, _), some in sorted(rising.items(), reverse=True) if len(rising) > 1 else rising.items():
            top = end_of[old]
            for p in some:
                top -= 1
                other, at = order[top], place[p]
                order[at], place[other] = other, at
                order[top], place[p] = p, top
            if top > old:
                end_of[top], end_of[old] = end_of[old], top
                for p in some:
                    group[p] = top
        end = start
    return group, before


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes in ascending order.  ``text`` must end with a
    symbol smaller than all others.

    Taken in order, each suffix places those that reach it with their Lyndon
    prefix at the next free place of their groups.
    """
    group, before = lyndon_groups(text)
    free, out, placed = list(range(len(text))), [0] * len(text), [False] * len(text)
    if text:
        out[0], placed[-1] = len(text) - 1, True
    for at in range(len(text)):
        s = out[at] - 1
        while s >= 0 and not placed[s]:
            start = group[s]
            out[free[start]], placed[s] = s, True
            free[start] += 1
            s = before[s]
    return out


def common_prefixes(text: list[int], order: list[int]) -> list[int]:
    """How many symbols each suffix shares with the one before it in ``order``.

    Taken in text order, a suffix shares at most one symbol less than the
    suffix that begins one symbol earlier, so the comparisons never start over.
    """
    place, out, same = [0] * len(text), [0] * len(text), 0
    for at, s in enumerate(order):
        place[s] = at
    for s, at in enumerate(place):
        if not at:
            same = 0
            continue
        other = order[at - 1]
        while text[s + same] == text[other + same]:
            same += 1
        out[at] = same
        same = max(0, same - 1)
    return out
