"""Suffix automaton (Blumer et al., 1985) over passages from multiple documents."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Each state's transitions, suffix link, longest substring length, and earliest document id."""

    moves: list[dict[int | None, int]]
    links: list[int]
    lengths: list[int]
    first_docs: list[int]


def build_automaton(passages: Iterable[tuple[int, Sequence[int]]]) -> SuffixAutomaton:
    """Build an automaton from `(doc_id, symbols)` pairs, which must be sorted by ascending id."""
    automaton = SuffixAutomaton([{}], [-1], [0], [0])
    transitions, links, lengths, first_docs = automaton
    last = 0
    for doc_id, symbols in passages:
        # The None separator never occurs in a text, so matches cannot cross passage boundaries.
        for symbol in (*symbols, None):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            first_docs.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            first_docs.append(first_docs[target])
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]
            links[target] = links[last] = clone
    return automaton


def find_matched_spans(
    automaton: SuffixAutomaton, doc_id: int, symbols: Sequence[int], min_length: int
) -> list[list[int]]:
    """Return maximal spans covered by matches of at least `min_length` with lower document ids.

    `length` is the matching statistic: the length of the longest match with an earlier document
    that ends at the current symbol.
    """
    transitions, links, lengths, first_docs = automaton
    spans: list[list[int]] = []
    state = length = 0
    for end, symbol in enumerate(symbols, 1):
        while True:
            target = transitions[state].get(symbol)
            if target and first_docs[target] < doc_id:
                state, length = target, length + 1
                break
            if not state:
                break
            state = links[state]
            length = lengths[state]
        if length >= min_length:
            if spans and end - length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - length, end])
    return spans
