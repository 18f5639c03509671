"""Detect licenses in texts with word-level template matching.

Each template (see ``license_templates``) is compiled into an acyclic automaton over words.
A passage matches only if it contains all required words in order, so a license with a modified
or negated clause is not mistaken for the original.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crashmart.llm.license_templates import LICENSE_NAMES, LICENSE_TEMPLATES
from crashmart.llm.words import (
    TokenisedTexts,
    counts_to_offsets,
    to_list_array,
    text_udf_columns,
)

Templates = Sequence[tuple[str, str]]

_WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MARKUP_PATTERN = re.compile(r"(\[\[|\]\]|<<.*?>>)", re.DOTALL)
_BOUNDED_PLACEHOLDER_PATTERN = re.compile(r"<<\w+:([1-9]\d*)>>")
_UNBOUNDED_PLACEHOLDER_PATTERN = re.compile(r"<<\w+:\*>>")
# Number of preceding words that identify the start of an unbounded wildcard.
_LEAD_IN_WORDS = 4

# Special symbols. Edges can be wildcards (_ANY) or epsilon transitions (_NOTHING). Texts can
# contain words outside the alphabet (_FOREIGN), and end with a marker that no edge consumes (_END).
_ANY, _NOTHING, _FOREIGN, _END = -1, -2, -3, -4

_FINDING_FIELDS = (
    "label: STRING, kind: STRING, first_word: BIGINT, n_words: BIGINT, score: DOUBLE"
)


@dataclass(frozen=True)
class Automaton:
    """A word-level nondeterministic finite automaton (NFA) whose last state is accepting.

    ``edges`` lists each state's incoming (earlier state, symbol) transitions. A state in
    ``lead_ins`` consumes arbitrary words until its lead-in sequence occurs again.
    """

    edges: list[list[tuple[int, int]]]
    lead_ins: dict[int, list[int]]

    @classmethod
    def compile(cls, markup: str, alphabet: dict[bytes, int]) -> Automaton:
        """Compile a template, adding its words to ``alphabet``."""
        edges: list[list[tuple[int, int]]] = [[]]

        def add_state(*incoming: tuple[int, int]) -> int:
            edges.append(list(incoming))
            return len(edges) - 1

        def add_literal(state: int, text: str) -> int:
            for word in _WORD_PATTERN.findall(text.encode().lower()):
                state = add_state((state, alphabet.setdefault(word, len(alphabet))))
            return state

        state, optional_starts, lead_ins = 0, [], {}
        for previous_part, part in pairwise(["", *_MARKUP_PATTERN.split(markup)]):
            if part == "[[":
                optional_starts.append(state)
            elif part == "]]":
                if not optional_starts:
                    raise ValueError(
                        f"an optional region ends before it begins: {markup!r}"
                    )
                state = add_state((state, _NOTHING), (optional_starts.pop(), _NOTHING))
            elif placeholder := _BOUNDED_PLACEHOLDER_PATTERN.fullmatch(part):
                end_states = [
                    state := add_state((state, _ANY))
                    for _ in range(int(placeholder[1]))
                ]
                state = add_state(*((end, _NOTHING) for end in end_states))
            elif _UNBOUNDED_PLACEHOLDER_PATTERN.fullmatch(part):
                if not (words := _WORD_PATTERN.findall(previous_part.encode().lower())):
                    raise ValueError(
                        f"an open region must follow mandatory wording: {markup!r}"
                    )
                state = add_state((state, _ANY))
                lead_ins[state] = [alphabet[word] for word in words[-_LEAD_IN_WORDS:]]
            elif part.startswith("<<"):
                end_states = [
                    add_literal(state, alternative) for alternative in part.split("|")
                ]
                state = add_state(*((end, _NOTHING) for end in end_states))
            else:
                state = add_literal(state, part)
        if optional_starts:
            raise ValueError(f"an optional region never ends: {markup!r}")

        min_literals = [0]
        for incoming in edges[1:]:
            min_literals.append(
                min(min_literals[source] + (symbol >= 0) for source, symbol in incoming)
            )
        if not min_literals[-1]:
            raise ValueError(f"a template needs mandatory wording: {markup!r}")
        return cls(edges, lead_ins)

    def _openings(self) -> set[int]:
        """Return the symbols that can start a match."""
        epsilon_closure, symbols = {0}, set()
        for target, incoming in enumerate(self.edges):
            for source, symbol in incoming:
                if source in epsilon_closure and symbol == _NOTHING:
                    epsilon_closure.add(target)
                elif source in epsilon_closure:
                    symbols.add(symbol)
        return symbols

    def find(self, symbols: np.ndarray, known_positions: np.ndarray) -> np.ndarray:
        """Return (start, end, literal word count) for each match not contained in a longer one.

        All candidate matches advance together, one state at a time. ``known_positions`` lists
        the positions of the words that are in the alphabet.
        """
        start_symbols = self._openings()
        if _ANY in start_symbols:
            starts = np.arange(len(symbols))
        else:
            starts = known_positions[
                np.isin(symbols[known_positions], list(start_symbols))
            ]
        state_matches = [np.column_stack([starts, starts, np.zeros_like(starts)])]
        empty = state_matches[0][:0]
        for target, incoming in enumerate(self.edges[1:], 1):
            active = [
                (state_matches[source], symbol)
                for source, symbol in incoming
                if len(state_matches[source])
            ]
            advanced = [
                _advance_matches(matches, symbol, symbols) for matches, symbol in active
            ] or [empty]
            merged = (
                np.unique(np.concatenate(advanced), axis=0)
                if advanced[1:]
                else advanced[0]
            )
            if target in self.lead_ins and len(merged):
                merged = _expand_wildcard(merged, self.lead_ins[target], symbols)
            state_matches.append(merged)

        start, end, n_literals = state_matches[-1].T
        accepted = state_matches[-1][np.lexsort((-n_literals, -end, start))]
        return accepted[np.diff(np.maximum.accumulate(accepted[:, 1]), prepend=-1) > 0]


def _advance_matches(
    matches: np.ndarray, symbol: int, symbols: np.ndarray
) -> np.ndarray:
    """Advance (start, position, literal word count) rows along an edge, dropping mismatches."""
    if symbol == _NOTHING:
        return matches
    if symbol == _ANY:
        return matches[symbols[matches[:, 1]] != _END] + (0, 1, 0)
    return matches[symbols[matches[:, 1]] == symbol] + (0, 1, 1)


def _expand_wildcard(
    matches: np.ndarray, lead_in: list[int], symbols: np.ndarray
) -> np.ndarray:
    """Expand each match to every position up to the end of its text or of the next ``lead_in``."""
    lead_in_ends = np.flatnonzero(symbols == lead_in[0])
    for symbol in lead_in[1:]:
        lead_in_ends = lead_in_ends[symbols[lead_in_ends + 1] == symbol] + 1
    stops = np.union1d(lead_in_ends, np.flatnonzero(symbols == _END))
    counts = stops[np.searchsorted(stops, matches[:, 1])] - matches[:, 1] + 1
    expanded = matches.repeat(counts, axis=0)
    expanded[:, 1] += np.arange(len(expanded)) - counts_to_offsets(counts)[:-1].repeat(
        counts
    )
    return expanded


def _scan_texts(
    automata: list[tuple[str, str, Automaton]], alphabet: list[bytes], texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    words = TokenisedTexts.alphanumeric(texts)
    known_words = pa.array(alphabet, pa.large_binary())
    word_symbols = pc.index_in(
        words.distinct.cast(pa.large_binary()), value_set=known_words
    )
    symbols = np.insert(
        word_symbols.fill_null(_FOREIGN).to_numpy()[words.codes], words.bounds[1:], _END
    )
    text_starts = words.bounds[:-1] + np.arange(len(texts))
    known_positions = np.flatnonzero(symbols >= 0)

    template_matches = [
        automaton.find(symbols, known_positions) for _, _, automaton in automata
    ]
    template_ids = np.repeat(
        np.arange(len(automata)),
        np.array([len(matches) for matches in template_matches], int),
    )
    matches = np.concatenate([np.empty((0, 3), np.int64), *template_matches])
    order = np.argsort(matches[:, 0], kind="stable")
    (start, end, n_literals), template_ids = matches[order].T, template_ids[order]
    text_indices = np.searchsorted(text_starts, start, side="right") - 1
    findings = {
        "label": pa.array([label for label, _, _ in automata], pa.string()).take(
            template_ids
        ),
        "kind": pa.array([kind for _, kind, _ in automata], pa.string()).take(
            template_ids
        ),
        "first_word": start - text_starts[text_indices],
        "n_words": end - start,
        "score": n_literals / (end - start),
    }
    finding_structs = pa.record_batch(findings).to_struct_array()
    counts = np.bincount(text_indices, minlength=len(texts))
    return {"n_words": words.counts, "licenses": to_list_array(finding_structs, counts)}


def scan_licenses(
    docs: DataFrame,
    templates: Templates = LICENSE_TEMPLATES,
    names: Templates = LICENSE_NAMES,
) -> DataFrame:
    """Scan each full text and add ``n_words`` and ``licenses``, its matches ordered by position.

    ``templates`` and ``names`` hold (label, markup) pairs. Each match has a ``label``, a ``kind``
    (``template`` or ``name``), a zero-based ``first_word``, ``n_words``, and a ``score``: the
    fraction of its words matched literally rather than by a wildcard. Words are sequences of
    ASCII letters, digits and non-ASCII characters.

    No shuffle is needed, and duplicate rows get the same matches. Null or empty texts have none.
    Existing columns with the output names are overwritten.
    """
    alphabet: dict[bytes, int] = {}
    automata = [
        (label, kind, Automaton.compile(markup, alphabet))
        for kind, patterns in (("template", templates), ("name", names))
        for label, markup in patterns
    ]
    schema = f"n_words BIGINT, licenses ARRAY<STRUCT<{_FINDING_FIELDS}>>"
    return docs.withColumns(
        text_udf_columns(partial(_scan_texts, automata, list(alphabet)), schema)
    )
