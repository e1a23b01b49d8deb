"""Merging sorted runs of strings without comparing a known common prefix again."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

#: One string of a run: how many bytes it shares with the one before, the other bytes, and what it stands for.
Coded = tuple[int, bytes, object]


def shared_length(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that are known to share ``known`` bytes."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_coded(strings: Sequence[tuple[bytes, object]]) -> Iterator[Coded]:
    """A run: the strings in order, each without the bytes it shares with the one before."""
    before = b""
    for string, value in sorted(strings, key=lambda s: s[0]):
        shared = shared_length(before, string)
        yield shared, string[shared:], value
        before = string


def merge_runs(runs: Sequence[Iterator[Coded]]) -> Iterator[tuple[int, bytes, object]]:
    """All strings of the runs in order: bytes shared with the string before, the string, and its value.

    A tree holds the loser of each match with the length of the prefix it
    shares with its winner. The next string of the winning run is matched
    along its path to the root: as all strings there are compared with the
    same last winner, a longer shared prefix wins outright, and only equal
    ones need a look at further bytes.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    sources = [iter(run) for run in runs]
    last = [b""] * len(runs)

    def following(i: int) -> tuple[int, bytes | None, object, int]:
        coded = next(sources[i], None) if i < len(sources) else None
        if coded is None:
            return -1, None, None, i
        shared, rest, value = coded
        last[i] = last[i][:shared] + rest
        return shared, last[i], value, i

    def match(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """Winner and loser; the loser then carries what it shares with the winner."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[1] is None:
            return a, b
        shared = shared_length(a[1], b[1], a[0])
        if a[1][shared : shared + 1] > b[1][shared : shared + 1]:
            a, b = b, a
        return a, (shared, *b[1:])

    losers: list[tuple] = [()] * width

    def play(node: int) -> tuple:
        if node >= width:
            return following(node - width)
        winner, losers[node] = match(play(2 * node), play(2 * node + 1))
        return winner

    best = play(1)
    while best[1] is not None:
        yield best[:3]
        node = best[3] + width
        best = following(best[3])
        while node > 1:
            node //= 2
            best, losers[node] = match(best, losers[node])
