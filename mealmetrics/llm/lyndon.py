"""Lyndon words and repetitions in sequences of numbers.

The first phase of Baier's suffix sorter groups the suffixes of a sequence by
the longest Lyndon word that each begins with.  Repetitions follow from these
words: every run with a period p holds, under the order of the symbols or under
its reverse, Lyndon words of length p that stand side by side.
"""

from __future__ import annotations

import numpy as np


def lyndon_groups(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes of ``symbols`` by the longest Lyndon word at their start.

    Returns, for each position, its group's number and that word's length (the
    Lyndon array).  Groups take the places of a suffix array and are numbered
    by their first place.  They are worked off from the highest: each member
    lengthens the word of the nearest suffix before it that is in a lower group.
    """
    n = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    first = np.flatnonzero(np.diff(symbols[by_symbol], prepend=-1))
    sizes = np.diff(first, append=n)
    in_group = np.empty(n, np.int64)
    in_group[by_symbol] = np.repeat(first, sizes)
    group = in_group.tolist()
    members = dict(zip(first.tolist(), (part.tolist() for part in np.split(by_symbol, first[1:]))))
    size = dict(zip(first.tolist(), sizes.tolist()))
    length = dict.fromkeys(size, 1)
    ends_at = dict(zip((first + sizes - 1).tolist(), first.tolist()))
    # neighbours among the suffixes not worked off; place n stands for both ends
    before, after = [n, *range(n)], [*range(1, n + 1), 0]
    before[0], before[n] = n, n - 1
    found = [0] * n

    last = n - 1
    while last >= 0:
        top = ends_at[last]
        word = length[top]
        repeats: dict[int, int] = {}
        for i in members.pop(top):
            if group[i] == top:
                found[i] = word
                p, following = before[i], after[i]
                after[p], before[following] = following, p
                repeats[p] = repeats.get(p, 0) + 1
        repeats.pop(n, None)
        moves: dict[tuple[int, int], list[int]] = {}
        for p, times in repeats.items():
            moves.setdefault((times, group[p]), []).append(p)
        for times, lower in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            moved = moves[times, lower]
            longer = length[lower] + times * word
            if len(moved) == size[lower]:
                length[lower] = longer
                continue
            end = lower + size[lower]
            new = end - len(moved)
            ends_at[end - 1], ends_at[new - 1] = new, lower
            size[lower] -= len(moved)
            size[new], length[new], members[new] = len(moved), longer, moved
            for p in moved:
                group[p] = new
        last = top - 1
    return np.array(group), np.array(found)


def common_extension(symbols: np.ndarray, a: int, b: int, step: int) -> int:
    """How far the symbols from ``a`` and from ``b > a`` on agree; ``step`` is 1 forwards, -1 backwards."""
    left = len(symbols) - b if step > 0 else a + 1
    agreed, block = 0, 16
    while agreed < left:
        size = min(block, left - agreed)
        x, y = a + step * agreed, b + step * agreed
        if step > 0:
            differs = symbols[x : x + size] != symbols[y : y + size]
        else:
            differs = (symbols[x - size + 1 : x + 1] != symbols[y - size + 1 : y + 1])[::-1]
        if differs.any():
            return agreed + int(differs.argmax())
        agreed, block = agreed + size, 2 * block
    return agreed


def runs(symbols: np.ndarray, min_length: int, min_exponent: int) -> set[tuple[int, int, int]]:
    """Maximal repetitions as (start, length, smallest period).

    A run's length is at least ``min_length`` and ``min_exponent`` (2 or more)
    times its period.  ``symbols`` are numbers from 0 on.
    """
    found = set()
    n = len(symbols)
    if n < max(min_length, min_exponent):
        return found
    places = np.arange(n)
    for order in (symbols, symbols.max() - symbols):
        group, length = lyndon_groups(order)
        behind = np.append(group, -1)[np.minimum(places + length, n)] == group
        ahead = (places >= length) & (group[places - length] == group)
        # such a run holds this many whole Lyndon words in a row, all in one group; take the first of them
        candidates = places[~ahead]
        at = candidates
        for _ in range(min_exponent - 2):
            going_on = behind[at]
            candidates, at = candidates[going_on], (at + length[at])[going_on]
        for root in candidates.tolist():
            period = int(length[root])
            if root + period >= n and min_exponent > 2:
                continue
            right = common_extension(symbols, root, root + period, 1) if root + period < n else 0
            left = common_extension(symbols, root - 1, root + period - 1, -1) if root else 0
            whole = left + period + right
            if whole >= max(min_length, min_exponent * period):
                found.add((root - left, whole, period))
    return found
