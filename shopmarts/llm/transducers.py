"""Small weighted finite-state transducers that rewrite the symbols of a clause."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

#: One step: the next state, the symbol written, the weight added.
Arc = tuple[int, str, float]


@dataclass(frozen=True)
class Transducer:
    """``arcs[state][symbol]`` is the step taken; a symbol without an arc is
    copied without weight and leads to ``otherwise[state]`` (default: stay)."""

    arcs: tuple[Mapping[str, Arc], ...]
    otherwise: Mapping[int, int]

    def step(self, state: int, symbol: str) -> Arc:
        return self.arcs[state].get(symbol) or (self.otherwise.get(state, state), symbol, 0.0)

    def then(self, other: Transducer, symbols: Iterable[str]) -> Transducer:
        """The composition: ``other`` reads what this one writes, weights add up."""
        symbols, width = tuple(symbols), len(other.arcs)
        arcs = []
        for a in range(len(self.arcs)):
            for b in range(width):
                row = {}
                for symbol in symbols:
                    next_a, middle, first = self.step(a, symbol)
                    next_b, written, second = other.step(b, middle)
                    row[symbol] = (next_a * width + next_b, written, first + second)
                arcs.append(row)
        return Transducer(tuple(arcs), {})
