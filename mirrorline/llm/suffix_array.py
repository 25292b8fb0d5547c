"""Suffix arrays by linear grouping, for sequences of integers.

Suffixes are first sorted into groups by their longest Lyndon prefix. Groups are handled from the
highest down: every suffix points to the nearest smaller one before it, and the suffixes pointed at
move to a higher group of their own. Afterwards one pass from the smallest suffix up puts each group
in order, since what follows the Lyndon prefix is smaller and so already has its place. No shorter
text is named and sorted in between.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in ascending order; a suffix that is a prefix of another comes first."""
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    order = np.argsort(text, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], np.diff(text[order]) != 0]))
    ends = np.zeros(n, np.int64)
    ends[heads] = np.append(heads[1:], n)
    group = np.empty(n, np.int64)
    group[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    group, smaller = lyndon_groups(order.tolist(), place.tolist(), group.tolist(), ends.tolist())
    return np.array(in_group_order(group, smaller), np.int64)


def lyndon_groups(order: list[int], place: list[int], group: list[int], ends: list[int]) -> tuple[list[int], list[int]]:
    """Refine groups by first symbol into groups by Lyndon prefix; also each suffix's nearest smaller one to the left.

    A group is named by the place of its first member; ``ends`` holds where it ends.
    """
    smaller = [-1] * len(order)
    end = len(order)
    while end:
        start = group[order[end - 1]]
        if start == end - 1:  # most groups have one member, which follows one suffix at most
            before = order[start] - 1
            while before >= 0 and group[before] > start:
                before = smaller[before]
            smaller[order[start]] = before
            if before >= 0:
                old, at = group[before], place[before]
                top = ends[old]
                last = top - 1
                other = order[last]
                order[at], place[other] = other, at
                order[last], place[before] = before, last
                ends[old] = last
                ends[last] = top
                group[before] = last
            end = start
            continue
        copies: dict[int, int] = {}  # how often this group's prefix follows in a row, by what it follows
        repeats: dict[int, int] = {}
        for suffix in sorted(order[start:end]):
            before = suffix - 1
            while before >= 0 and group[before] > start:
                before = smaller[before]
            count = 1
            if before >= 0 and group[before] == start:
                count = repeats[before] + 1
                before = smaller[before]
            repeats[suffix] = count
            smaller[suffix] = before
            if before >= 0 and copies.get(before, 0) < count:
                copies[before] = count
        if len(copies) == 1:
            levels = [list(copies)]
        else:
            by_count = defaultdict(list)
            for before, count in copies.items():
                by_count[count].append(before)
            levels = [by_count[count] for count in sorted(by_count, reverse=True)]
        for level in levels:
            left = defaultdict(list)
            for before in level:
                left[group[before]].append(before)
            for old, moving in left.items():
                last = top = ends[old]
                for suffix in moving:  # to the end of what is left of the group
                    last -= 1
                    other, at = order[last], place[suffix]
                    order[at], place[other] = other, at
                    order[last], place[suffix] = suffix, last
                ends[old] = last
                ends[last] = top
                for suffix in moving:
                    group[suffix] = last
        end = start
    return group, smaller


def in_group_order(group: list[int], smaller: list[int]) -> list[int]:
    """Place all suffixes: each one placed makes room for those whose Lyndon prefix ends right before it."""
    n = len(group)
    result, free, placed = [0] * n, group.copy(), [False] * n
    following = list(range(n + 1))  # next free place of the group that starts here
    suffix = n - 1  # the empty suffix is the smallest
    for i in range(n):
        while suffix >= 0 and not placed[suffix]:
            head = free[suffix]
            at = following[head]
            result[at] = suffix
            following[head] = at + 1
            placed[suffix] = True
            suffix = smaller[suffix]
        suffix = result[i] - 1
    return result


def shared_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many symbols each suffix in ``order`` shares with the one before it (0 for the first).

    Two neighbours that follow equal symbols share one symbol less than the pair that starts with those. Only the
    other pairs are compared, which are few in repetitive texts.
    """
    place = np.arange(len(text))
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    known = np.zeros(len(text), bool)
    known[1:] = (before[1:] > 0) & (text[:-1] == text[before[1:] - 1])
    shared = np.zeros(len(text), np.int64)  # by the place where a suffix starts
    going = np.flatnonzero(~known & (before >= 0))
    length = 0
    while len(going):
        a, b = before[going] + length, going + length
        inside = np.maximum(a, b) < len(text)
        going, a, b = going[inside], a[inside], b[inside]
        going = going[text[a] == text[b]]
        length += 1
        shared[going] = length
    compared = np.maximum.accumulate(np.where(known, 0, place))
    return (shared[compared] - (place - compared))[order]
