"""Fuzzy word lookup in a lexicon, using Levenshtein automata intersected with the lexicon's trie.

A *position* is an NFA state: a trie node, the edits used to reach it, and the pending letter of a half-finished
transposition. Each input letter maps one set of positions to the next, pruning positions that exceed the edit budget
of every term in their subtree. The DFA is built lazily: each set is added to a transition table when a word first
reaches it, so once the table is warm, whole arrays of words are matched with one vectorised NumPy step per letter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.arrays import (
    changes,
    distinct,
    sizes_to_offsets,
    row_indices,
    unpack_binary,
)

Position = tuple[int, int, int]

_DEAD, _START = 0, 1
_NO_MATCH = (0, -1)
_MAX_CACHED_STATES = 200_000


def max_edit_distance(term: str) -> int:
    """Return the edit budget: 0 for terms of up to four letters, 1 for up to eight, and 2 for longer ones."""
    return (len(term) > 4) + (len(term) > 8)


class FuzzyLexicon:
    """A fuzzy matcher over a list of terms.

    An edit is an insertion, deletion, substitution or adjacent transposition. Runs of one letter are capped at two.
    """

    def __init__(self, terms: Sequence[str]):
        self._alphabet = pa.array(
            sorted({ord(letter) for term in terms for letter in term}), pa.uint32()
        )
        self._width = len(self._alphabet) + 1
        self._children: list[dict[int, int]] = [{}]
        self._affordable = [max(map(max_edit_distance, terms), default=0)]
        self._ends: dict[int, tuple[int, int]] = {}
        letters, offsets = self._letters(pa.array(terms, pa.string()))
        for term_id, term in enumerate(terms):
            self._add(
                term_id,
                letters[offsets[term_id] : offsets[term_id + 1]].tolist(),
                max_edit_distance(term),
            )
        self._forget()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest matching term index (-1 if none) and edit distance. Ties go to the first term."""
        if len(self._states) > _MAX_CACHED_STATES:
            self._forget()
        letters, offsets = self._letters(words)
        lengths = np.diff(offsets)
        states = np.full(len(words), _START)
        active = np.arange(len(words))
        for depth in count():
            active = active[(lengths[active] > depth) & (states[active] != _DEAD)]
            if not len(active):
                break
            table_indices = (
                states[active] * self._width + letters[offsets[active] + depth]
            )
            self._fill(distinct(table_indices[self._table[table_indices] < 0]))
            states[active] = self._table[table_indices]
        edits, term_ids = self._verdicts[states].T
        return term_ids, edits

    def _letters(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as 1-based alphabet indices, with word offsets. Letters outside the alphabet map to 0."""
        code_points = np.frombuffer(
            unpack_binary(words, np.uint8)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        keep_mask = changes(code_points) | changes(row_indices(offsets))
        keep_mask[1:] |= keep_mask[:-1].copy()
        letters = (
            pc.index_in(code_points[keep_mask], self._alphabet).fill_null(-1).to_numpy()
            + 1
        )
        return letters, sizes_to_offsets(keep_mask)[offsets]

    def _add(self, term_id: int, letters: list[int], max_edits: int) -> None:
        node = 0
        for letter in letters:
            node = self._children[node].setdefault(letter, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._affordable.append(0)
            self._affordable[node] = max(self._affordable[node], max_edits)
        self._ends.setdefault(node, (term_id, max_edits))

    def _closure(self, node: int, edits: int) -> Iterator[Position]:
        """Yield a position's epsilon closure: itself and the positions reachable by deleting letters of a term."""
        if edits <= self._affordable[node]:
            yield node, edits, 0
        if edits < self._affordable[node]:
            for child in self._children[node].values():
                yield from self._closure(child, edits + 1)

    def _successors(self, position: Position, letter: int) -> Iterator[Position]:
        node, edits, pending = position
        if pending:
            yield from self._closure(node, edits) if letter == pending else ()
            return
        if letter in self._children[node]:
            yield from self._closure(self._children[node][letter], edits)
        if edits < self._affordable[node]:
            yield from self._closure(node, edits + 1)
            for expected_letter, child in self._children[node].items():
                yield from self._closure(child, edits + 1)
                if (
                    transposed_node := self._children[child].get(letter)
                ) and edits < self._affordable[transposed_node]:
                    yield transposed_node, edits + 1, expected_letter

    def _forget(self) -> None:
        self._moves: list[dict[Position, frozenset[Position]]] = [
            {} for _ in range(self._width)
        ]
        self._states = [frozenset(), frozenset(self._closure(0, 0))]
        self._numbers = {state: state_id for state_id, state in enumerate(self._states)}
        self._table = np.full(2 * self._width, -1, np.int32)
        self._verdicts = np.array([_NO_MATCH, _NO_MATCH])

    def _next_state(self, state_id: int, letter: int) -> int:
        transitions = self._moves[letter]
        for position in self._states[state_id].difference(transitions):
            transitions[position] = frozenset(self._successors(position, letter))
        next_state = frozenset().union(*map(transitions.get, self._states[state_id]))
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states)
            self._states.append(next_state)
        return self._numbers[next_state]

    def _verdict(self, state: frozenset[Position]) -> tuple[int, int]:
        candidates = (
            (edits, *self._ends[node])
            for node, edits, pending in state
            if node in self._ends and not pending
        )
        return min(
            (
                (edits, term_id)
                for edits, term_id, max_edits in candidates
                if edits <= max_edits
            ),
            default=_NO_MATCH,
        )

    def _fill(self, table_indices: np.ndarray) -> None:
        n_existing_states = len(self._states)
        self._table[table_indices] = [
            self._next_state(*divmod(index, self._width))
            for index in table_indices.tolist()
        ]
        if len(self._states) > len(self._verdicts):
            self._table = np.append(
                self._table, np.full(len(self._states) * self._width, -1, np.int32)
            )
            self._verdicts = np.concatenate(
                [self._verdicts, np.tile(_NO_MATCH, (len(self._states), 1))]
            )
        for state_id in range(n_existing_states, len(self._states)):
            self._verdicts[state_id] = self._verdict(self._states[state_id])
