"""Normalize obfuscated words: leetspeak (1d10t), letter spacing (i d i o t) and repeats (iiidiot).

The input is modelled as the output of a noisy channel. Each character has a few candidate
decodings, each with a cost: keep it, replace it with a lookalike letter, or delete it. The Viterbi
algorithm finds the path through this lattice that minimizes the channel cost plus the cost under a
character language model of the corpus. Each distinct word is decoded once per batch, and decoding
is vectorized across words, one character per step.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tagtide.llm import corpus
from tagtide.llm.arrays import sizes_to_offsets, run_offsets, segment_sums
from tagtide.llm.batches import IS_WORD_BYTE, TextBatch, make_byte_mask
from tagtide.llm.tallies import count_slots

# Maps each leetspeak character to the letters it may represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " .-_*~"

# Channel costs in nats. Double letters are often intentional; longer runs rarely are.
LOOKALIKE_COST = 1.0
CLOSING_SIGN_COST = 5.0
SPACING_COST = 0.5
SPLITTING_COST = 4.0
DOUBLING_COST = 4.0
STRETCHING_COST = 0.5

# Model alphabet: the word boundary, a-z, one symbol for all digits, and buckets for other letters.
_BOUNDARY, _DIGIT, _N_SYMBOLS = 0, 27, 36
_NGRAM_ORDER = 4
_N_STATES = _N_SYMBOLS ** (_NGRAM_ORDER - 1)

# Costs are quantized to integers so that ties break the same way on every platform.
_UNITS_PER_NAT = 32
_COST_BITS = 20
_EMPTY_SYMBOL = -1
_IMPOSSIBLE_COST = -1
# Longer runs without whitespace are decoded in segments of this many characters.
_MAX_SEGMENT_LENGTH = 256

_IS_SPACE = make_byte_mask(string.whitespace)
_MAY_BE_LETTER = IS_WORD_BYTE | make_byte_mask("".join(LOOKALIKES))
_IS_SEPARATOR = make_byte_mask(SEPARATORS)
_IS_CLOSING_SIGN = make_byte_mask("!+|")


def _build_symbol_table() -> np.ndarray:
    """Map code points up to U+FFFF to model symbols. Higher code points use the last entry."""
    code_points = np.arange(1 << 16)
    is_letter = np.char.isalpha(code_points.astype("<u4").view("<U1"))
    table = np.where(
        is_letter, _DIGIT + 1 + code_points % (_N_SYMBOLS - _DIGIT - 1), _BOUNDARY
    )
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    table[ord("0") : ord("9") + 1] = _DIGIT
    return table.astype(np.uint8)


def _build_lookalike_table() -> np.ndarray:
    table = np.zeros((256, 2), dtype=np.int32)
    for char, letters in LOOKALIKES.items():
        table[ord(char), : len(letters)] = list(letters.encode())
    return table


_SYMBOL_TABLE = _build_symbol_table()
_LOOKALIKE_TABLE = _build_lookalike_table()


class Deobfuscator:
    """Noisy-channel decoder using a character 4-gram model of words with Witten-Bell smoothing."""

    def __init__(self, counts: np.ndarray):
        """Build the model from ``counts``, the frequency of each ``encode_ngrams`` value."""
        probs = np.full((1, _N_SYMBOLS), 1 / _N_SYMBOLS, np.float32)
        for context_len in range(_NGRAM_ORDER):
            ngram_counts = counts.reshape(
                -1, _N_SYMBOLS**context_len, _N_SYMBOLS
            ).sum(axis=0, dtype=np.float32)
            n_distinct = np.maximum(
                (ngram_counts > 0).sum(axis=1, keepdims=True, dtype=np.float32), 1
            )
            backoff_probs = np.tile(probs, (len(ngram_counts) // len(probs), 1))
            probs = (ngram_counts + n_distinct * backoff_probs) / (
                ngram_counts.sum(axis=1, keepdims=True) + n_distinct
            )
        # The probability floor limits overcorrection of out-of-vocabulary words.
        self._costs = (
            np.rint(-np.log(probs + 1e-5) * _UNITS_PER_NAT).astype(np.int16).ravel()
        )

    @classmethod
    def fit(cls, docs: DataFrame) -> Deobfuscator:
        """Fit the model on the character n-gram counts of all documents."""
        texts = corpus.select_texts(docs).select("text")
        return cls(
            count_slots(
                texts, lambda _, batch: encode_ngrams(batch), _N_SYMBOLS**_NGRAM_ORDER
            )
        )

    def restore(self, texts: TextBatch) -> TextBatch:
        """Return the most likely deobfuscated form of each text, in lowercase."""
        segments, first_segment_idx = _split_segments(_lower(texts))
        encoded = segments.to_arrow().dictionary_encode()
        restored_chunks = [
            self._restore_pieces(chunk)
            for _, chunk in TextBatch.of(encoded.dictionary).parts(1 << 18)
        ]
        restored_dictionary = pa.chunked_array(
            restored_chunks, pa.string()
        ).combine_chunks()
        restored_segments = TextBatch.of(restored_dictionary.take(encoded.indices))
        return TextBatch(
            restored_segments.data, restored_segments.offsets[first_segment_idx]
        )

    def _restore_pieces(self, segments: TextBatch) -> pa.StringArray:
        code_points, offsets = _to_code_points(segments)
        candidates, costs = _build_lattice(code_points, offsets)
        has_alternative = (costs[:, 1] != _IMPOSSIBLE_COST) | (
            costs[:, 3] != _IMPOSSIBLE_COST
        )
        ambiguous_idx = np.flatnonzero(segment_sums(has_alternative, offsets))
        decoded = self._viterbi(
            candidates, costs, offsets[ambiguous_idx], offsets[ambiguous_idx + 1]
        )
        n_bytes = np.searchsorted([0, 0x80, 0x800, 0x10000], decoded, "right")
        data = (
            decoded[decoded != _EMPTY_SYMBOL]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        return TextBatch(
            np.frombuffer(data, np.uint8), sizes_to_offsets(n_bytes)[offsets]
        ).to_arrow()

    def _viterbi(
        self, candidates, costs, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the candidate at each position on the minimum-cost path through each segment.

        A hypothesis is a (segment, model state, cost) triple. Each step keeps only the lowest-cost
        hypothesis per segment and state.
        """
        segment = np.arange(len(starts))
        state = np.zeros_like(segment)
        path_cost = np.zeros_like(segment)
        active, backpointers = segment, []
        while len(active):
            rows, choice = np.nonzero(
                costs[starts[segment[active]] + len(backpointers)] != _IMPOSSIBLE_COST
            )
            parent = active[rows]
            segment, state = segment[parent], state[parent]
            pos = starts[segment] + len(backpointers)
            candidate = candidates[pos, choice]
            is_emitted = candidate != _EMPTY_SYMBOL
            symbol = _SYMBOL_TABLE.take(candidate, mode="clip")
            ngram = state * _N_SYMBOLS + symbol
            path_cost = (
                path_cost[parent] + costs[pos, choice] + self._costs[ngram] * is_emitted
            )
            state = np.where(
                is_emitted, ngram % _N_STATES * (symbol != _BOUNDARY), state
            )

            is_last = pos + 1 == stops[segment]
            path_cost += self._costs[state * _N_SYMBOLS + _BOUNDARY] * (
                is_last & (state != 0)
            )
            state[is_last] = 0
            group_keys = segment * _N_STATES + state
            order = np.argsort(group_keys << _COST_BITS | path_cost, kind="stable")
            best_idx = order[run_offsets(group_keys[order])[:-1]]
            segment = segment[best_idx]
            state = state[best_idx]
            path_cost = path_cost[best_idx]
            active = np.flatnonzero(~is_last[best_idx])
            backpointers.append(
                (
                    parent[best_idx],
                    pos[best_idx],
                    candidate[best_idx],
                    np.flatnonzero(is_last[best_idx]),
                )
            )

        decoded = candidates[:, 0].copy()
        path_idx = active
        for parent, pos, candidate, finished in reversed(backpointers):
            path_idx = np.concatenate([path_idx, finished])
            decoded[pos[path_idx]] = candidate[path_idx]
            path_idx = parent[path_idx]
        return decoded


def encode_ngrams(texts: TextBatch) -> np.ndarray:
    """Encode each character and its preceding context within the word as an integer n-gram id."""
    code_points, offsets = _to_code_points(_lower(texts))
    symbols = np.insert(
        _SYMBOL_TABLE.take(code_points, mode="clip"), offsets[1:], _BOUNDARY
    )
    ngram_ids = symbols.astype(np.int32)
    prev_symbols = np.roll(symbols, 1)
    for lag in range(1, _NGRAM_ORDER):
        ngram_ids += prev_symbols * np.int32(_N_SYMBOLS**lag)
        prev_symbols = np.roll(prev_symbols, 1) * (prev_symbols != _BOUNDARY)
    return ngram_ids


def _lower(texts: TextBatch) -> TextBatch:
    return TextBatch.of(pc.utf8_lower(texts.to_arrow()))


def _to_code_points(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<i4"
    )
    return code_points, sizes_to_offsets(pc.utf8_length(texts.to_arrow()).to_numpy())


def _shift_mask(mask: np.ndarray, shift: int, offsets: np.ndarray) -> np.ndarray:
    """Return each position's previous (1) or next (-1) value, or False at a sequence boundary."""
    shifted = np.roll(mask, shift)
    boundaries = (offsets[:-1] if shift > 0 else offsets[1:] - 1)[np.diff(offsets) > 0]
    shifted[boundaries] = False
    return shifted


def _find_letter_spacing(
    is_letter: np.ndarray, is_separator: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the separators within runs of three or more isolated letters."""
    is_isolated = (
        is_letter
        & ~_shift_mask(is_letter, 1, offsets)
        & ~_shift_mask(is_letter, -1, offsets)
    )
    is_gap = (
        is_separator
        & _shift_mask(is_isolated, 1, offsets)
        & _shift_mask(is_isolated, -1, offsets)
    )
    is_interior = _shift_mask(is_gap, 1, offsets) & _shift_mask(is_gap, -1, offsets)
    return is_gap & (
        _shift_mask(is_interior, 1, offsets) | _shift_mask(is_interior, -1, offsets)
    )


def _split_segments(texts: TextBatch) -> tuple[TextBatch, np.ndarray]:
    """Split texts after each whitespace character that is not letter spacing.

    Returns the segments and the index of each text's first segment.
    """
    is_lead_byte = texts.data.view(np.int8) >= -0x40
    chars = TextBatch(
        texts.data[is_lead_byte],
        sizes_to_offsets(pc.utf8_length(texts.to_arrow()).to_numpy()),
    )
    may_be_letter = chars.classes(_MAY_BE_LETTER)
    is_separator = chars.classes(_IS_SEPARATOR)
    is_split = np.zeros(len(texts.data) + 1, dtype=bool)
    is_split[1:][is_lead_byte] = chars.classes(_IS_SPACE) & ~_find_letter_spacing(
        may_be_letter, is_separator, chars.offsets
    )
    is_split[texts.offsets] = True
    split_offsets = np.flatnonzero(is_split)
    if len(
        oversized_idx := np.flatnonzero(np.diff(split_offsets) > _MAX_SEGMENT_LENGTH)
    ):
        for start, stop in zip(
            split_offsets[oversized_idx], split_offsets[oversized_idx + 1]
        ):
            is_split[
                start + np.flatnonzero(is_lead_byte[start:stop])[::_MAX_SEGMENT_LENGTH]
            ] = True
        split_offsets = np.flatnonzero(is_split)
    return TextBatch(texts.data, split_offsets), np.searchsorted(
        split_offsets, texts.offsets
    )


def _build_lattice(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character (original, two lookalikes, deletion) and their costs."""
    symbols = _SYMBOL_TABLE.take(code_points, mode="clip")
    is_letter = (symbols != _BOUNDARY) & (symbols != _DIGIT)
    segment_has_letter = np.repeat(
        segment_sums(is_letter, offsets) > 0, np.diff(offsets)
    )
    candidates = np.full((len(code_points), 4), _EMPTY_SYMBOL, np.int32)
    candidates[:, 0] = code_points
    candidates[:, 1:3] = _LOOKALIKE_TABLE.take(
        code_points * segment_has_letter, axis=0, mode="clip"
    )
    may_be_letter = is_letter | (candidates[:, 1] != 0)
    costs = np.full(candidates.shape, _IMPOSSIBLE_COST, np.int16)
    costs[:, 0] = 0

    def set_cost(choice: int, mask: np.ndarray, nats: float) -> None:
        costs[mask, choice] = round(nats * _UNITS_PER_NAT)

    is_trailing_punct = _IS_CLOSING_SIGN.take(code_points, mode="clip") & ~_shift_mask(
        symbols != _BOUNDARY, -1, offsets
    )
    for choice in (1, 2):
        set_cost(choice, candidates[:, choice] != 0, LOOKALIKE_COST)
        set_cost(
            choice, (candidates[:, choice] != 0) & is_trailing_punct, CLOSING_SIGN_COST
        )

    is_separator = _IS_SEPARATOR.take(code_points, mode="clip")
    set_cost(
        3,
        is_separator
        & _shift_mask(may_be_letter, 1, offsets)
        & _shift_mask(may_be_letter, -1, offsets),
        SPLITTING_COST,
    )
    set_cost(
        3, _find_letter_spacing(may_be_letter, is_separator, offsets), SPACING_COST
    )
    is_repeat = (code_points == np.roll(code_points, 1)) & _shift_mask(
        may_be_letter, 1, offsets
    )
    set_cost(3, is_repeat, DOUBLING_COST)
    set_cost(
        3,
        is_repeat
        & (_shift_mask(is_repeat, 1, offsets) | _shift_mask(is_repeat, -1, offsets)),
        STRETCHING_COST,
    )
    return candidates, costs
