"""Read and write a corpus as compressed token ids, ordered by document id.

All documents form one token stream, with an end-of-sequence (EOS) token after each document. Spark
range-partitions the documents by id, and each task tokenizes and range-codes one shard into one
file. Parquet is used as the container so that Spark commits the files safely on any file system.
Each row is a *segment* of whole documents:

==========  ==================================================
shard       index of the document id range
offset      token offset of this segment within its shard
n_ids       number of tokens in this segment
doc_ids     document ids, in order
sizes       token count of each document, including EOS
blocks      token ids, encoded as ``range_coder`` blocks
==========  ==================================================
"""

import math
import os
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tagtide.llm import corpus, range_coder
from tagtide.llm.arrays import from_lists, sizes_to_offsets, to_lists
from tagtide.llm.batches import TextBatch
from tagtide.llm.pretokens import ChunkCache, find_chunk_boundaries, pack_ids

SEGMENT_IDS = 8 << 20
SHARD_BYTES = 32 << 20

SCHEMA = (
    "shard int, offset long, n_ids long, "
    "doc_ids array<long>, sizes array<long>, blocks array<binary>"
)

_CHUNKS_PER_CONCAT = 32

# Rows are megabytes in size and already compressed. Give each its own row group so that they are
# read one at a time.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class ChunkTokenizer:
    """Batch-encode text chunks with a byte-level BPE tokenizer from the ``tokenizers`` library."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if (
            self._tokenizer.normalizer
            or not getattr(pre_tokenizer, "use_regex", False)
            or pre_tokenizer.add_prefix_space
        ):
            raise ValueError(
                "the tokenizer must be byte-level, and must not change or prefix the text"
            )
        # Encode special-token strings as plain text to prevent special-token injection.
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.post_processor = None
        # Each chunk is encoded only once, so the library's word cache would be pure overhead.
        self._tokenizer.model._resize_cache(0)
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, chunks: TextBatch) -> pa.ListArray:
        """Return the token ids of each chunk.

        The library is faster on longer inputs, so chunks are concatenated wherever that preserves
        the chunk boundary. The ids are then split back into chunks by token byte length.
        """
        is_group_boundary = ~find_chunk_boundaries(chunks)[chunks.offsets]
        is_group_boundary[::_CHUNKS_PER_CONCAT] = True
        groups = (
            TextBatch(chunks.data, chunks.offsets[is_group_boundary])
            .to_arrow()
            .to_pylist()
        )
        encodings = self._tokenizer.encode_batch_fast(groups, add_special_tokens=False)
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_lists(
            token_ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[token_ids]), chunks.offsets
            ),
        )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    shard_bytes: int = SHARD_BYTES,
    segment_ids: int = SEGMENT_IDS,
) -> None:
    """Tokenize ``docs`` into a new ``output_dir``, one file per roughly ``shard_bytes`` of text.

    Null or empty text produces only the EOS token. Every row is written, including duplicates. Rows
    with a null id come last, and other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            {"definition": file.read()}
        )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        cache = _get_worker_cache(broadcast_state.value)
        for doc_ids, sizes, token_ids in _iter_segments(
            _tokenize_batches(batches, cache, eos_id), segment_ids
        ):
            blocks = pa.array(range_coder.encode(token_ids), pa.binary())
            list_values = {"doc_ids": doc_ids, "sizes": sizes, "blocks": blocks}
            columns = {
                name: to_lists(values, [0, len(values)])
                for name, values in list_values.items()
            }
            yield pa.record_batch(
                {"offset": [offset], "n_ids": [len(token_ids)]} | columns
            )
            offset += len(token_ids)

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, math.ceil(corpus.total(docs) / shard_bytes))
    (
        corpus.with_doc_key(docs)
        .select("doc_id", "text", *corpus.KEY_COLUMNS)
        .repartitionByRange(n_shards, *corpus.KEY_COLUMNS)
        .sortWithinPartitions(corpus.KEY_COLUMNS)
        .mapInArrow(encode_shard, SCHEMA.removeprefix("shard int, "))
        .selectExpr("spark_partition_id() AS shard", "*")
        .write.options(**_WRITE_OPTIONS)
        .parquet(output_dir)
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, global token offset (``start``) and ``packed_ids``.

    Token ids are packed as little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    segments = spark.read.schema(SCHEMA).parquet(input_dir)
    shard_sizes = dict(sorted(segments.groupBy("shard").sum("n_ids").collect()))
    shard_starts = dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, offset, _, doc_ids, sizes, blocks in zip(*batch.columns):
                token_ids = range_coder.decode(blocks.as_py())
                offsets = sizes_to_offsets(sizes.values.to_numpy())
                if offsets[-1] != len(token_ids):
                    raise range_coder.CorruptBlockError(
                        "a segment's index does not fit its blocks"
                    )
                starts = shard_starts[shard.as_py()] + offset.as_py() + offsets[:-1]
                columns = {
                    "doc_id": doc_ids.values,
                    "start": starts,
                    "packed_ids": pack_ids(token_ids, offsets),
                }
                yield from pa.table(columns).to_batches(512)

    return segments.mapInArrow(
        decode_segments, "doc_id long, start long, packed_ids binary"
    )


TokenizedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def _get_worker_cache(worker_state: dict) -> ChunkCache:
    """Return this worker's chunk cache, creating it on first use.

    The cache is stored in the broadcast value, which a Python worker reuses across tasks.
    """
    if "cache" not in worker_state:
        # A task has one core, but by default the library starts a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = ChunkTokenizer(worker_state["definition"])
        worker_state["cache"] = ChunkCache(tokenizer.encode, tokenizer.n_ids)
    return worker_state["cache"]


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], cache: ChunkCache, eos_id: int
) -> Iterator[TokenizedBatch]:
    """Yield batches of document ids, token counts and token ids, with EOS after each document."""
    for batch in batches:
        for rows, token_lists in cache.encode(TextBatch.of(batch["text"])):
            token_ids, offsets = from_lists(token_lists)
            token_ids = np.insert(token_ids, offsets[1:], eos_id)
            yield batch["doc_id"][rows], np.diff(offsets) + 1, token_ids.astype(
                np.min_scalar_type(token_ids.max())
            )


def _iter_segments(
    batches: Iterable[TokenizedBatch], segment_ids: int
) -> Iterator[TokenizedBatch]:
    def flush(batches: list[TokenizedBatch]) -> TokenizedBatch:
        doc_ids, sizes, token_ids = zip(*batches)
        batches.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(sizes),
            np.concatenate(token_ids),
        )

    buffer: list[TokenizedBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(token_ids) for _, _, token_ids in buffer) >= segment_ids:
            yield flush(buffer)
    if buffer:
        yield flush(buffer)
