"""Front-coded runs of sorted strings and a loser tree that merges them.

A string of a run is stored as the length of the prefix that it shares with
the one before it, and the rest.  While merging, each candidate remembers how
much it shares with the string put out last, so no known prefix is compared
again: the candidate that shares more is the smaller one, and only equal
lengths need a look at the bytes behind them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

STEP = 32


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes at least."""
    end = min(len(a), len(b))
    while known < end:
        x, y = a[known : known + STEP], b[known : known + STEP]
        if x != y:
            n = min(len(x), len(y))
            differ = int.from_bytes(x[:n]) ^ int.from_bytes(y[:n])
            return known + n - (differ.bit_length() + 7) // 8
        known += STEP
    return end


def front_code(strings: Sequence[bytes], width: int) -> tuple[np.ndarray, bytes]:
    """Shared prefix lengths and the rests of sorted, different strings of ``width`` bytes each."""
    table = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, width)
    shared = np.zeros(len(table), np.uint16)
    shared[1:] = (table[1:] != table[:-1]).argmax(axis=1)
    return shared, table[np.arange(width) >= shared[:, None]].tobytes()


def front_decode(shared: np.ndarray, rests: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    """The strings of a run, each with the length it shares with the one before it."""
    at, last = 0, b""
    for n in shared.tolist():
        last = last[:n] + rests[at : at + width - n]
        at += width - n
        yield n, last


def merge(runs: Sequence[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs: for each string the length it shares with the one put out before it, its run and itself."""
    size = 1
    while size < len(runs):
        size *= 2
    texts: list[bytes | None] = [None] * size
    known = [0] * size
    for i, run in enumerate(runs):
        known[i], texts[i] = next(run, (0, None))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        x, y = texts[a], texts[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        n = shared_prefix(x, y, known[a])
        if x[n:] <= y[n:]:
            known[b] = n
            return a, b
        known[a] = n
        return b, a

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while texts[best] is not None:
        yield known[best], best, texts[best]
        known[best], texts[best] = next(runs[best], (0, None))
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
