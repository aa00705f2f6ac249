"""Licence notice detection using a generalised suffix automaton over the words of all templates.

Streaming a text through the automaton yields its matching statistics: at each word, the longest
substring that ends there and occurs in some template. Long matches that appear in the same order in
both the text and a template are chained, so a notice is still detected when a name has been filled
in or a clause changed. The scan is a single pass with no shuffle.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tagtide.llm import corpus
from tagtide.llm.batches import TextBatch, map_texts
from tagtide.llm.license_texts import PHRASES, TEMPLATES

# Shorter templates are licence names. Every word in them matters, so they require an exact match.
_SHORT_TEMPLATE_WORDS = 16

_FINDINGS_SCHEMA = (
    "n_words long, places array<struct<word: long, label: string>>, "
    "spans array<struct<start: long, stop: long, label: string, coverage: double>>, score double"
)


class SuffixAutomaton:
    """Minimal automaton that accepts every substring of the given token sequences."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)
        # For each state, the sequence index and end position of every occurrence of its substrings.
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for seq_id, sequence in enumerate(sequences):
            for position, state, _ in self.matching_statistics(enumerate(sequence)):
                while state > 0:
                    self.ends[state].append((seq_id, position + 1))
                    state = self._link[state]

    def matching_statistics(
        self, tokens: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(position, state, length)`` of the longest match at each ``(position, token)``.

        Callers must filter out tokens that occur in no sequence; a gap in positions ends a match.
        """
        state = length = next_position = 0
        for position, token in tokens:
            if position != next_position:
                state = length = 0
            while token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            state = self._moves[state][token]
            length = length + 1
            next_position = position + 1
            yield position, state, length

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._exact_target(last, token)
        new_state = self._add_state(self._longest[last] + 1, 0, {})
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_target(last, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Find or clone the state whose longest substring is that of ``state`` plus ``token``."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1


class MatchChain(NamedTuple):
    """A chain of ordered matches, with its position and the number of template words covered."""

    covered: int
    start: int
    stop: int
    template_stop: int


class LicenseScanner:
    """Finds exact matches of labelled ``phrases`` and fuzzy matches of labelled ``templates``.

    A chain consists of matches of at least ``min_match`` words, at most ``max_gap`` words apart in
    the text. It is reported if it covers at least ``min_coverage`` of its template.
    """

    def __init__(
        self,
        phrases: Sequence[tuple[str, str]] = PHRASES,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_match: int = 4,
        max_gap: int = 24,
        min_coverage: float = 0.8,
    ):
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._labels = [label for label, _ in (*phrases, *templates)]
        words, offsets = _words(
            TextBatch.of([text for _, text in (*phrases, *templates)])
        )
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._sequences = [
            tokens.tolist()
            for tokens in np.split(encoded.indices.to_numpy(), offsets[1:-1])
        ]
        self._automaton = SuffixAutomaton(self._sequences)
        self._shortest = min(min_match, *map(len, self._sequences))
        self._n_phrases = len(phrases)
        self._exact = {
            seq_id: sequence
            for seq_id, sequence in enumerate(self._sequences)
            if seq_id < len(phrases) or len(sequence) < _SHORT_TEMPLATE_WORDS
        }
        self._exact_at = [self._exact_endings(ends) for ends in self._automaton.ends]

    def scan(self, texts: TextBatch) -> list[dict]:
        words, offsets = _words(texts)
        tokens = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        return [
            self._scan_one(tokens[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ]

    def _exact_endings(self, ends: list[tuple[int, int]]) -> list[int]:
        """Return ids of the phrases and names that a state's match ends with, if long enough."""
        prefix = self._sequences[ends[0][0]][: ends[0][1]] if ends else []
        return [
            seq_id
            for seq_id, words in self._exact.items()
            if prefix[-len(words) :] == words
        ]

    def _scan_one(self, tokens: np.ndarray) -> dict:
        known_positions = np.flatnonzero(tokens >= 0)
        token_stream = zip(known_positions.tolist(), tokens[known_positions].tolist())
        phrase_hits, spans, longest_by_start = [], [], {}
        for position, state, length in self._automaton.matching_statistics(
            token_stream
        ):
            if length >= self._shortest:
                longest_by_start[position + 1 - length] = (length, state)
                for seq_id in self._exact_at[state]:
                    if (size := len(self._sequences[seq_id])) <= length:
                        spans.append(
                            (
                                position + 1 - size,
                                position + 1,
                                self._labels[seq_id],
                                1.0,
                            )
                        )
                        if seq_id < self._n_phrases:
                            phrase_hits.append(
                                (position + 1 - size, self._labels[seq_id])
                            )

        score = 1.0 if spans else 0.0
        for seq_id, chain in self._chains(longest_by_start):
            coverage = chain.covered / len(self._sequences[seq_id])
            score = max(score, coverage)
            if coverage >= self._min_coverage:
                spans.append((chain.start, chain.stop, self._labels[seq_id], coverage))
        return {
            "n_words": len(tokens),
            "places": sorted(phrase_hits),
            "spans": sorted(spans),
            "score": score,
        }

    def _chains(
        self, longest_by_start: dict[int, tuple[int, int]]
    ) -> Iterator[tuple[int, MatchChain]]:
        """Return the highest-coverage chain of maximal matches for each template and start word."""
        chains_by_template: dict[int, deque[MatchChain]] = defaultdict(deque)
        best: dict[tuple[int, int], MatchChain] = {}
        for start, (length, state) in longest_by_start.items():
            stop = start + length
            for seq_id, template_stop in self._automaton.ends[state]:
                if seq_id in self._exact or length < self._min_match:
                    continue
                active_chains = chains_by_template[seq_id]
                while active_chains and active_chains[0].stop < start - self._max_gap:
                    active_chains.popleft()
                chain = MatchChain(length, start, stop, template_stop)
                for prev in active_chains:
                    gain = min(
                        length, stop - prev.stop, template_stop - prev.template_stop
                    )
                    if gain > 0 and prev.covered + gain > chain.covered:
                        chain = MatchChain(
                            prev.covered + gain, prev.start, stop, template_stop
                        )
                active_chains.append(chain)
                best[seq_id, chain.start] = max(
                    chain, best.get((seq_id, chain.start), chain)
                )
        return ((seq_id, chain) for (seq_id, _), chain in best.items())


def _words(texts: TextBatch) -> tuple[pa.BinaryArray, np.ndarray]:
    words = texts.runs()
    return texts.lower_ascii().cut(words.starts, words.ends), words.offsets


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``places``, ``spans`` and ``score`` for each input row.

    ``places`` holds the start word index and label of every phrase occurrence, and ``spans`` the
    word range, label and coverage of every matched phrase and template. Word indices are 0-based.
    ``score`` is the maximum coverage of any chain, reported or not. Null or empty texts have no
    findings and score 0. Every row is scanned regardless of its id, and other columns are ignored.
    """
    scanner = scanner or LicenseScanner()
    arrow_type = to_arrow_type(StructType.fromDDL(_FINDINGS_SCHEMA))

    def scan_batch(texts: TextBatch) -> dict[str, pa.Array]:
        return dict(
            zip(arrow_type.names, pa.array(scanner.scan(texts), arrow_type).flatten())
        )

    return map_texts(corpus.select_texts(docs), scan_batch, _FINDINGS_SCHEMA)
