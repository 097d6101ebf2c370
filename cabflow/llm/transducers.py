"""Weighted finite-state transducers as tables of arcs, and their composition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Transducer:
    """Reads symbols from state 0 on and writes one for each.

    ``arcs`` lead from a state and a symbol to the next state, the symbol
    written and its weight.  A symbol without an arc is copied, and
    ``others`` gives the next state, by state.
    """

    arcs: Mapping[tuple[int, str], tuple[int, str, float]]
    others: tuple[int, ...] = (0,)

    def step(self, state: int, symbol: str) -> tuple[int, str, float]:
        return self.arcs.get((state, symbol)) or (self.others[state], symbol, 0.0)

    def written(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """What is written for each symbol, with its weight."""
        state = 0
        for symbol in symbols:
            state, out, weight = self.step(state, symbol)
            yield out, weight


def composed(first: Transducer, second: Transducer, symbols: Iterable[str]) -> Transducer:
    """One transducer that writes what ``second`` makes of the output of ``first``; weights add up.

    Its states are the pairs of states that can be reached with ``symbols``, which are all that it reads.
    """
    symbols = list(symbols)
    pairs, numbers, arcs = [(0, 0)], {(0, 0): 0}, {}
    for pair in pairs:
        for symbol in symbols:
            one, between, weight = first.step(pair[0], symbol)
            two, out, more = second.step(pair[1], between)
            if (one, two) not in numbers:
                numbers[one, two] = len(pairs)
                pairs.append((one, two))
            arcs[numbers[pair], symbol] = numbers[one, two], out, weight + more
    return Transducer(arcs, tuple(range(len(pairs))))


def within_reach(opener: str, reach: int, changes: Mapping[str, str]) -> Transducer:
    """Rewrites symbols by ``changes`` if at most ``reach`` symbols back there is an ``opener``."""
    following = (0, *range(2, reach + 1), 0)
    arcs = {(state, opener): (1, opener, 0.0) for state in range(reach + 1)}
    for state in range(1, reach + 1):
        arcs |= {(state, old): (following[state], new, 0.0) for old, new in changes.items()}
    return Transducer(arcs, following)


def once_seen(openers: Mapping[str, str], before: Mapping[str, str], after: Mapping[str, str]) -> Transducer:
    """Rewrites symbols by ``before`` up to the first of ``openers`` and by ``after`` behind it; openers by their own value."""
    arcs = {(0, old): (0, new, 0.0) for old, new in before.items()}
    arcs |= {(1, old): (1, new, 0.0) for old, new in after.items()}
    arcs |= {(state, old): (1, new, 0.0) for state in (0, 1) for old, new in openers.items()}
    return Transducer(arcs, (0, 1))
