"""Byte-level BPE as relational queries, which DuckDB runs inside each Spark partition.

A word is a set of rows, one per token position. A recursive query joins adjacent tokens with
the merge table, merges the leftmost lowest-rank pair in every word at once, and repeats
until no word changes. Decoding joins ids with the vocabulary and concatenates in position order.
No shuffle is needed, and a failed task can simply be retried.
"""

import base64
import heapq
from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tagtide.llm import corpus
from tagtide.llm.arrays import (
    from_lists,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    chunk_slices,
    to_lists,
)
from tagtide.llm.batches import TextBatch
from tagtide.llm.pretokens import SPLIT_PATTERN, ChunkCache, pack_ids

# Each row holds its token and the next one, so a single join finds the mergeable pairs. A merge
# keeps the pair's right row. A word with no mergeable pair is marked finished and stops recursing.
CONTRACT_SQL = """
WITH RECURSIVE state(word, pos, token, following, finished) AS (
    SELECT word, pos, token, following, false FROM positions
    UNION ALL
    SELECT state.word,
           CASE WHEN pos > best_pos THEN pos - 1 ELSE pos END,
           CASE WHEN pos = best_pos + 1 THEN merged ELSE token END,
           CASE WHEN pos = best_pos - 1 THEN merged ELSE following END,
           merged IS NULL
    FROM state LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS best_pos
        FROM (
            SELECT word, min(rank::BIGINT << 32 | pos) AS best
            FROM state JOIN merges ON token = left_token AND following = right_token
            WHERE NOT finished
            GROUP BY word
        )
    ) AS choice ON state.word = choice.word
    WHERE NOT finished AND pos IS DISTINCT FROM best_pos
)
SELECT word, pos, token FROM state WHERE finished
"""

# Tokens may contain partial UTF-8 characters, so they are concatenated as hex strings.
DECODE_SQL = """
SELECT doc, unhex(string_agg(hexed, '' ORDER BY pos)) AS decoded
FROM sequences JOIN vocabulary USING (token)
GROUP BY doc
"""

# The recursive query rewrites a word once per merge, which is quadratic in its length. Words longer
# than this many bytes use a heap-based implementation of the same merge rule.
MAX_SQL_WORD_LENGTH = 128

_DECODE_BATCH_IDS = 1 << 19


class Vocabulary:
    """Tokens loaded from a ``.tiktoken`` file. A token's rank is its id and its merge priority."""

    def __init__(self, path: str):
        with open(path, "rb") as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.n_ids = max(self.ranks.values()) + 1
        self.byte_ids = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (self.ranks[token[:split]], self.ranks[token[split:]], rank)
            for token, rank in self.ranks.items()
            for split in range(1, len(token))
            if token[:split] in self.ranks and token[split:] in self.ranks
        ]
        self.merges = np.array(merges, np.int32).reshape(-1, 3)


class Codec:
    """BPE encoder and decoder with its own in-memory database of vocabulary and merge tables."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._ids = np.fromiter(vocabulary.ranks.values(), np.int32)
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        merges = pa.table(
            list(vocabulary.merges.T), ["left_token", "right_token", "rank"]
        )
        self._db.from_arrow(merges).create("merges")
        hex_tokens = [token.hex() for token in vocabulary.ranks]
        self._db.from_arrow(pa.table({"token": self._ids, "hexed": hex_tokens})).create(
            "vocabulary"
        )

    def close(self) -> None:
        self._db.close()

    def encode(self, texts: TextBatch) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words_per_text = [
            self._split(text)
            for text in texts.to_arrow().to_numpy(zero_copy_only=False)
        ]
        ids, offsets = self._encode_words(
            [word.encode() for word in chain.from_iterable(words_per_text)]
        )
        return to_lists(
            ids, offsets[sizes_to_offsets([len(words) for words in words_per_text])]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        if ids.flatten().null_count:
            raise ValueError("a token id is null")
        tokens, offsets = from_lists(ids)
        if not (is_known := np.isin(tokens, self._ids)).all():
            raise ValueError(
                f"token id {tokens[~is_known][0]} is not in the vocabulary"
            )
        sequences = {
            "doc": offsets_to_segment_ids(offsets),
            "pos": np.arange(len(tokens)),
            "token": tokens,
        }
        result = self._query(DECODE_SQL, "sequences", sequences)
        doc_to_row = np.full(len(ids), -1)
        doc_to_row[result["doc"].to_numpy()] = np.arange(len(result))
        decoded = result["decoded"].take(pa.array(doc_to_row, mask=doc_to_row < 0))
        return decoded.combine_chunks().cast(pa.binary()).fill_null(b"")

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, returning flat token ids and per-word offsets.

        A word in the vocabulary maps directly to its token, even if no merge sequence produces it.
        """
        ranks = self._vocabulary.ranks
        whole_word_ids = np.array([ranks.get(word, -1) for word in words], np.int32)
        word_batch = TextBatch.of(pa.array(words, pa.binary()))
        is_long = np.diff(word_batch.offsets) > MAX_SQL_WORD_LENGTH
        known_indices = np.flatnonzero(whole_word_ids >= 0)
        results = [
            (known_indices, np.zeros_like(known_indices), whole_word_ids[known_indices])
        ]
        results.append(
            self._contract(word_batch, np.flatnonzero((whole_word_ids < 0) & ~is_long))
        )
        for word_index in np.flatnonzero((whole_word_ids < 0) & is_long):
            tokens = _merge_with_heap(words[word_index], ranks)
            results.append(
                (np.full(len(tokens), word_index), np.arange(len(tokens)), tokens)
            )
        word_index, pos, token = (np.concatenate(column) for column in zip(*results))
        offsets = sizes_to_offsets(np.bincount(word_index, minlength=len(words)))
        ids = np.empty(len(token), np.int32)
        ids[offsets[word_index] + pos] = token
        return ids, offsets

    def _contract(
        self, words: TextBatch, word_indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        sizes = np.diff(words.offsets)[word_indices]
        tokens = self._vocabulary.byte_ids[
            words.data[concat_ranges(words.offsets[word_indices], sizes)]
        ]
        next_tokens = np.roll(tokens, -1)
        next_tokens[np.cumsum(sizes) - 1] = -1
        columns = {
            "word": np.repeat(word_indices, sizes),
            "pos": concat_ranges(0, sizes),
            "token": tokens,
        }
        result = self._query(
            CONTRACT_SQL, "positions", columns | {"following": next_tokens}
        )
        return tuple(column.to_numpy() for column in result.columns)

    def _query(
        self, sql: str, view_name: str, columns: dict[str, np.ndarray]
    ) -> pa.Table:
        table = pa.table(
            {column: values.astype(np.int32) for column, values in columns.items()}
        )
        return self._db.register(view_name, table).sql(sql).to_arrow_table()


def _merge_with_heap(word: bytes, ranks: dict[bytes, int]) -> np.ndarray:
    """Encode one word using a linked list of tokens and a heap of pairs keyed by (rank, position)."""
    size = len(word)
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap: list[tuple[int, int, int, int]] = []

    def push_pair(start: int) -> None:
        if start >= 0 and (middle := token_ends[start]) < size:
            rank = ranks.get(word[start : token_ends[middle]])
            if rank is not None:
                heapq.heappush(heap, (rank, start, middle, token_ends[middle]))

    for start in range(size):
        push_pair(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_ends[start] == middle and token_ends[middle] == end:
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return np.array(
        [ranks[word[start:end]] for start, end in enumerate(token_ends) if end],
        np.int32,
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and token ``ids`` without special tokens.

    Null or empty text produces no ids, and invalid UTF-8 bytes are read as U+FFFD. Rows with a null
    or duplicate ``doc_id`` are encoded like all others, and other columns are ignored.
    """
    return _map_ids(docs, vocabulary, lambda _, ids: {"ids": ids}, "ids array<int>")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each row in one pass, returning ``doc_id``, ``packed_ids`` and ``decoded``.

    Token ids are packed as little-endian uint32, the format a trainer reads.
    """

    def build_columns(codec: Codec, ids: pa.ListArray) -> dict[str, pa.Array]:
        return {"packed_ids": pack_ids(*from_lists(ids)), "decoded": codec.decode(ids)}

    return _map_ids(
        docs, vocabulary, build_columns, "packed_ids binary, decoded binary"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token ``ids``, returning its ``doc_id`` and the ``decoded`` bytes.

    A null list decodes to empty bytes. A null or unknown token id fails the job.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(Codec(vocabulary)) as codec:
            for batch in batches:
                for rows in chunk_slices(
                    batch["ids"].offsets.to_numpy(), _DECODE_BATCH_IDS
                ):
                    decoded = codec.decode(batch["ids"][rows])
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][rows], "decoded": decoded}
                    )

    typed_df = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS array<int>) AS ids"
    )
    return typed_df.mapInArrow(decode_partition, "doc_id long, decoded binary")


def _map_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    build_columns: Callable[[Codec, pa.ListArray], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(Codec(vocabulary)) as codec:
            cache = ChunkCache(codec.encode, vocabulary.n_ids)
            for batch in batches:
                for rows, ids in cache.encode(TextBatch.of(batch["text"])):
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][rows]} | build_columns(codec, ids)
                    )

    return corpus.select_texts(docs).mapInArrow(
        encode_partition, f"doc_id long, {schema}"
    )
