"""Lossless compression of token ids by adaptive context mixing and range coding.

Ids are encoded in blocks. Each block starts from a fresh model and has its own checksum, so it can
be decoded independently and corruption is limited to that block. Three models are mixed linearly:

- order 0: the frequency of each id in the block so far;
- order 1: the id that last followed the previous id;
- order 2: the id that last followed the previous two ids.

After every seventh id, each order's weight moves towards the fraction of that id's probability
that it contributed. Coding is sequential within a block, so it is vectorized across blocks: each
block is one lane of an array, and each step processes one id per lane.

A block consists of a header (id count, alphabet size in bytes, CRC-32 of the ids), the alphabet
(its distinct ids, delta-encoded and compressed) and the coder's 32-bit words. All integers are
little-endian.
"""

import struct
import zlib
from collections.abc import Sequence

import numpy as np
import zstandard

from tagtide.llm.arrays import distinct, sizes_to_offsets, concat_ranges

BLOCK_IDS = 4096

_HEADER_FORMAT = "<HHI"

# Probabilities are scaled by 2^22. The range stays between 2^28 and 2^60 and is renormalized one
# word at a time.
_PRECISION = 22
_TOTAL_FREQ = 1 << _PRECISION
_FLOOR_BITS = 28
_WORD_BITS = 32

_PAIR_SLOTS = 2048
_PAIR_MULTIPLIER = 2531
_WEIGHT_UPDATE_INTERVAL = 7
_WEIGHT_SMOOTHING = 24
_MAX_PREDICTED_FREQ = np.float32(_TOTAL_FREQ * 0.95)
_MIN_PREDICTED_FREQ = _TOTAL_FREQ // 200
_MAX_COMBINED_FREQ = _TOTAL_FREQ * 31 // 32
# Steps at which the order-0 frequency table is rebuilt, at increasing intervals.
_RECOUNT_STEPS = frozenset((0, 48, 192, 512, 1152, 2304))
# Per-symbol state, packed for a single memory access: the count and cumulative count of smaller
# symbols as of the last rebuild, the running count, and the most recent successor symbol.
_ENTRY_DTYPE = np.dtype(
    [(name, np.int16) for name in ("count", "below", "seen", "follower")]
)


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or its decoded ids fail checksum validation."""


class _ContextMixer:
    """Context-mixing models for all lanes. A symbol is an id's index in its lane's alphabet.

    A symbol's interval covers the weights of the orders that predict it, then its order-0 mass.
    Shifting right by 31 turns the sign bit into a bitmask, which is faster than boolean selection.
    """

    def __init__(self, alphabet_sizes: np.ndarray):
        n_lanes = len(alphabet_sizes)
        self._alphabet_sizes = alphabet_sizes.astype(np.int32)
        self._highest_symbols = (alphabet_sizes - 1).astype(np.int16)
        self._first_entries = sizes_to_offsets(alphabet_sizes)[:-1]
        self._symbol_of_entry = concat_ranges(0, alphabet_sizes).astype(np.int16)
        self._entries = np.zeros(len(self._symbol_of_entry), _ENTRY_DTYPE)
        self._entries["seen"], self._entries["follower"] = 1, -1
        self._packed_entries = self._entries.view(np.int64)

        self._pair_followers = np.full(n_lanes * _PAIR_SLOTS, -1, np.int16)
        self._first_pairs = _PAIR_SLOTS * np.arange(n_lanes)
        self._last_entry, self._last_pair = self._first_entries, self._first_pairs
        self._last_symbol = np.zeros(n_lanes, np.int16)
        self._guesses = np.full((2, n_lanes), -1, np.int32)
        self._weights = np.full((2, n_lanes), _TOTAL_FREQ // 8, np.int32)

    def predict(self, step: int) -> None:
        if step in _RECOUNT_STEPS:
            self._recount(step)
        self._is_known = ~(self._guesses >> 31)
        self._masses = self._weights & self._is_known
        order0_mass = (_TOTAL_FREQ - self._masses[0] - self._masses[1]).astype(
            np.float32
        )
        self._unit = (order0_mass / self._lane_counts).astype(np.int32)

    def symbol_at(self, cum_freq: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``cum_freq`` in each lane."""
        if self._symbol_of_count is None:
            self._symbol_of_count = np.repeat(
                self._symbol_of_entry, self._entries["count"]
            )
        predicted_entries = self._packed_entries.take(
            self._first_entries + self._guesses, mode="clip"
        )
        offsets = cum_freq - predicted_entries.view(_ENTRY_DTYPE)["below"] * self._unit
        second_is_smaller = (self._guesses[1] - self._guesses[0]) >> 31
        offsets[0] -= self._masses[1] & second_is_smaller
        offsets[1] -= self._masses[0] & ~second_is_smaller
        mass_below = np.minimum(offsets, self._masses) & ~(offsets >> 31)
        cum_count = ((cum_freq - mass_below[0] - mass_below[1]) / self._unit).astype(
            np.intp
        )
        symbol = self._symbol_of_count.take(self._first_counts + cum_count, mode="clip")
        return np.minimum(symbol, self._highest_symbols)

    def learn(self, step: int, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the models with each symbol and return its pre-update interval start and size."""
        entry_idx = self._first_entries + symbol
        pair_idx = self._first_pairs + (
            self._last_symbol * _PAIR_MULTIPLIER + symbol & _PAIR_SLOTS - 1
        )
        self._entries["follower"][self._last_entry] = symbol
        self._pair_followers[self._last_pair] = symbol
        self._last_entry, self._last_pair, self._last_symbol = (
            entry_idx,
            pair_idx,
            symbol,
        )
        packed = self._packed_entries.take(entry_idx, mode="clip")
        entry = packed.view(_ENTRY_DTYPE)
        entry["seen"] += 1
        self._packed_entries[entry_idx] = packed

        symbol_diff = self._guesses - symbol.astype(np.int32)
        mass_below = self._masses & (symbol_diff >> 31)
        symbol_mass = (self._masses & (symbol_diff - 1 >> 31)) - mass_below
        start = entry["below"] * self._unit + mass_below[0] + mass_below[1]
        size = entry["count"] * self._unit + symbol_mass[0] + symbol_mass[1]

        if step % _WEIGHT_UPDATE_INTERVAL == 0:
            contributions = symbol_mass.astype(np.float32) * (
                _MAX_PREDICTED_FREQ / size.astype(np.float32)
            )
            target_weights = contributions.astype(np.int32) + _MIN_PREDICTED_FREQ
            self._weights += (
                target_weights - self._weights
            ) // _WEIGHT_SMOOTHING & self._is_known
            # Cap the sum: an order with no prediction keeps its weight while the other's grows.
            np.minimum(
                self._weights[0],
                _MAX_COMBINED_FREQ - self._weights[1],
                out=self._weights[0],
            )
        self._guesses[0] = entry["follower"]
        self._guesses[1] = self._pair_followers.take(pair_idx, mode="clip")
        return start, size

    def _recount(self, step: int) -> None:
        self._entries["count"] = self._entries["seen"]
        cum_counts = sizes_to_offsets(self._entries["count"])[:-1]
        self._first_counts = cum_counts[self._first_entries]
        self._entries["below"] = cum_counts - np.repeat(
            self._first_counts, self._alphabet_sizes
        )
        self._lane_counts = (self._alphabet_sizes + step).astype(np.float32)
        self._symbol_of_count = None


def encode(ids: np.ndarray) -> list[bytes]:
    """Encode a sequence of token ids into compressed blocks. Ids must be below 2^31."""
    blocks = [ids[start : start + BLOCK_IDS] for start in range(0, len(ids), BLOCK_IDS)]
    if not blocks:
        return []
    symbols = np.zeros((len(blocks), len(blocks[0])), np.int16)
    id_to_symbol = np.empty(int(ids.max()) + 1, np.int16)
    compress = zstandard.ZstdCompressor(level=1).compress
    prefixes, alphabet_sizes = [], []
    for lane, block in zip(symbols, blocks):
        block = block.astype("<u4")
        alphabet = distinct(block)
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        lane[: len(block)] = id_to_symbol.take(block)
        deltas = compress(
            np.diff(alphabet, prepend=np.uint32(0))
            .view(np.uint8)
            .reshape(-1, 4)
            .T.tobytes()
        )
        prefixes.append(
            struct.pack(_HEADER_FORMAT, len(block), len(deltas), zlib.crc32(block))
            + deltas
        )
        alphabet_sizes.append(len(alphabet))
    words = _encode_lanes(
        _blocked_transpose(symbols), np.array(alphabet_sizes), len(blocks[-1])
    )
    return [
        prefix + lane.astype("<u4").tobytes() for prefix, lane in zip(prefixes, words)
    ]


def decode(blocks: Sequence[bytes]) -> np.ndarray:
    """Decode blocks and concatenate their ids. Raise ``CorruptBlockError`` if any is corrupt."""
    if not blocks:
        return np.zeros(0, "<u4")
    sizes, checksums, alphabets, words = zip(*map(_parse_block, blocks))
    symbols = _decode_lanes(
        words, np.array([len(alphabet) for alphabet in alphabets]), max(sizes)
    )
    offsets = sizes_to_offsets(sizes)
    ids = np.empty(offsets[-1], "<u4")
    for lane, (lane_symbols, start, stop) in enumerate(
        zip(_blocked_transpose(symbols), offsets, offsets[1:])
    ):
        ids[start:stop] = alphabets[lane].take(
            lane_symbols[: stop - start], mode="clip"
        )
        if zlib.crc32(ids[start:stop]) != checksums[lane]:
            raise CorruptBlockError(f"block {lane} fails its checksum")
    return ids


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in tiles that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for row in range(0, len(matrix), 16):
        result[:, row : row + 16] = matrix[row : row + 16].T
    return result


def _parse_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    try:
        n_ids, alphabet_bytes, checksum = struct.unpack_from(_HEADER_FORMAT, block)
        body = block[struct.calcsize(_HEADER_FORMAT) :]
        byte_planes = (
            zstandard.ZstdDecompressor()
            .stream_reader(body[:alphabet_bytes])
            .read(4 * BLOCK_IDS)
        )
        deltas = np.frombuffer(
            np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.tobytes(), "<u4"
        )
        words = np.frombuffer(body[alphabet_bytes:], "<u4")
    except (struct.error, zstandard.ZstdError, ValueError) as error:
        raise CorruptBlockError("a block's layout is damaged") from error
    if not 0 < len(deltas) <= n_ids <= BLOCK_IDS or len(words) < 2:
        raise CorruptBlockError("a block's sizes are impossible")
    return n_ids, checksum, np.cumsum(deltas, dtype=np.uint32), words


def _encode_lanes(
    symbols: np.ndarray, alphabet_sizes: np.ndarray, last_lane_size: int
) -> list[np.ndarray]:
    """Range-encode each column into words. The last column has only ``last_lane_size`` symbols."""
    n_steps, n_lanes = symbols.shape
    mixer = _ContextMixer(alphabet_sizes)
    low, width = np.zeros(n_lanes, np.int64), np.full(
        n_lanes, 1 << _FLOOR_BITS + _WORD_BITS
    )
    # Row i holds each lane's i-th word. Carries sit above the low 32 bits until propagated.
    words = np.zeros((n_steps * _PRECISION // _WORD_BITS + 4, n_lanes), np.int64)
    next_word = np.arange(n_lanes)

    def renormalize(lanes: np.ndarray) -> None:
        lane_low, write_idx = low[lanes], next_word[lanes]
        words.put(write_idx, lane_low >> _FLOOR_BITS)
        low[lanes] = (lane_low & (1 << _FLOOR_BITS) - 1) << _WORD_BITS
        width[lanes] <<= _WORD_BITS
        next_word[lanes] = write_idx + n_lanes

    for step in range(n_steps):
        mixer.predict(step)
        start, size = mixer.learn(step, symbols[step])
        if step >= last_lane_size:
            start[-1], size[-1] = 0, _TOTAL_FREQ
        width >>= _PRECISION
        low += width * start
        width *= size
        renormalize((width < 1 << _FLOOR_BITS).nonzero()[0])
    for _ in range(2):
        renormalize(np.arange(n_lanes))

    n_words = next_word // n_lanes
    for row in range(n_words.max() - 1, 0, -1):
        words[row - 1] += words[row] >> _WORD_BITS
    return [words[:size, lane] for lane, size in enumerate(n_words)]


def _decode_lanes(
    words: Sequence[np.ndarray], alphabet_sizes: np.ndarray, n_steps: int
) -> np.ndarray:
    """Decode each lane into a column of symbols. Values past a lane's last symbol are undefined."""
    symbols = np.empty((n_steps, len(words)), np.int16)
    mixer = _ContextMixer(alphabet_sizes)
    stream = np.concatenate([*words, np.zeros(1, np.uint32)])
    next_word = sizes_to_offsets([len(lane) for lane in words])[:-1] + 1
    # The first 60 bits are read at once, so all later reads straddle two words.
    leftover_bits = _WORD_BITS - _FLOOR_BITS
    code_offset = (
        stream[next_word - 1].astype(np.int64) << _FLOOR_BITS
        | stream[next_word] >> leftover_bits
    )
    stream = stream[:-1] << _FLOOR_BITS | stream[1:] >> leftover_bits
    width = np.full(len(words), 1 << _FLOOR_BITS + _WORD_BITS)
    for step in range(n_steps):
        mixer.predict(step)
        width >>= _PRECISION
        symbols[step] = mixer.symbol_at((code_offset // width).astype(np.int32))
        start, size = mixer.learn(step, symbols[step])
        code_offset -= width * start
        width *= size
        lanes = (width < 1 << _FLOOR_BITS).nonzero()[0]
        read_idx = next_word[lanes]
        code_offset[lanes] = code_offset[lanes] << _WORD_BITS | stream.take(
            read_idx, mode="clip"
        )
        width[lanes] <<= _WORD_BITS
        next_word[lanes] = read_idx + 1
    return symbols
