"""Deterministic weighted finite-state transducers and their composition."""

from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition on one input symbol: its next state, output and weight."""

    state: Hashable
    output: str
    weight: float = 1.0


class Transducer(NamedTuple):
    """A start state and a transition function that maps a state and a symbol to an arc."""

    start: Hashable
    arc: Callable[[Hashable, str], Arc]

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``other``, multiplying weights."""

        def composed_arc(states: tuple, symbol: str) -> Arc:
            first = self.arc(states[0], symbol)
            second = other.arc(states[1], first.output)
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer((self.start, other.start), composed_arc)

    def tabulate(self, alphabet: Iterable[str]) -> list[dict[str, Arc]]:
        """Build the transition table of all reachable states, numbering the start state 0."""
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        while len(table) < len(states):
            arcs = {symbol: self.arc(states[len(table)], symbol) for symbol in alphabet}
            for arc in arcs.values():
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            table.append(
                {
                    key: arc._replace(state=state_ids[arc.state])
                    for key, arc in arcs.items()
                }
            )
        return table
