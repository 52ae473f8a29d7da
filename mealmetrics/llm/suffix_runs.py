"""Sorted runs of byte strings: front coding, and merging without comparing known prefixes again."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known to be equal."""
    size = min(len(a), len(b))
    step = 32
    while known < size:
        if a[known : known + step] == b[known : known + step]:
            known = min(known + step, size)
        elif step == 1:
            break
        else:
            step = max(1, step // 4)
    return known


def front_coded(strings: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """For each of the sorted ``strings``, how much it shares with the one before it, and the rest."""
    before = b""
    for string in strings:
        shared = common_prefix(before, string)
        yield shared, string[shared:]
        before = string


def decoded(run: Iterable[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
    """(shared length, whole string) for each string of a front-coded run."""
    string = b""
    for shared, rest in run:
        string = string[:shared] + rest
        yield shared, string


def merged(runs: list[Iterable[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge front-coded sorted runs: (shared length with the string before, number of the run, string).

    A loser tree keeps, with each string that lost a comparison, the prefix
    that it shares with the winner.  Of two strings, the one that shares more
    with the last string given out is the smaller; only if both share equally
    much are bytes compared, and only those after the shared ones.
    """
    sources = [decoded(run) for run in runs]
    leaves = 1
    while leaves < len(sources):
        leaves *= 2
    # an entry is (shared, run, string); a string of None stands for a run that has ended
    ended = (-1, -1, None)

    def following(run: int):
        found = next(sources[run], None)
        return ended if found is None else (found[0], run, found[1])

    def play(a, b):
        """The smaller entry, then the other with what it shares with the smaller."""
        if a[2] is None or b[2] is None:
            return (b, a) if a[2] is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        x, y = a[2], b[2]
        shared = common_prefix(x, y, a[0])
        if shared == len(x) or (shared < len(y) and x[shared] < y[shared]):
            return a, (shared, b[1], y)
        return b, (shared, a[1], x)

    losers = [ended] * leaves
    level = [following(i) if i < len(sources) else ended for i in range(leaves)]
    while len(level) > 1:
        games = [play(a, b) for a, b in zip(level[::2], level[1::2])]
        losers[len(games) : 2 * len(games)] = [loser for _, loser in games]
        level = [winner for winner, _ in games]
    winner = level[0]
    while winner[2] is not None:
        yield winner[0], winner[1], winner[2]
        node = (winner[1] + leaves) // 2
        winner = following(winner[1])
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
