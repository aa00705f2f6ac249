import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tagtide.llm import bpe, pretokens
from tagtide.llm.batches import TextBatch
from tagtide.llm.pretokens import SPLIT_PATTERN, ChunkCache, resolve_tokenizer_path
from tagtide.llm.queries import MULTILINGUAL_RANKS
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    random_mixed_char_texts,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(resolve_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(("slot_bits", "n_ids"), [(21, 50_256), (5, 200_000)])
def test_token_ids_match_tiktoken_for_boundary_cases(
    vocabulary, library, monkeypatch, slot_bits, n_ids
):
    monkeypatch.setattr(pretokens, "_SLOT_BITS", slot_bits)
    rng = random.Random(0)
    long_words = [
        "".join(rng.choices("aebn", k=size)) for size in (127, 128, 129, 3000)
    ]
    texts = [*random_mixed_char_texts(3000), *long_words, "=" * 100, "=" * 1000]
    cache = ChunkCache(bpe.Codec(vocabulary).encode, n_ids)
    for batch in (texts[:1000], texts, [""], ["the"], ["the"]):
        actual = [
            row
            for _, ids in cache.encode(TextBatch.of(batch))
            for row in ids.to_pylist()
        ]
        assert actual == library.encode_ordinary_batch(batch)


def test_encodes_and_decodes_edge_case_rows(spark, vocabulary, library):
    rows = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    docs = make_documents_df(spark, make_edge_case_rows())
    encoded = bpe.encode(docs, vocabulary)
    assert to_multiset(encoded) == to_multiset(
        (i, library.encode_ordinary(text)) for i, text in rows
    )
    assert to_multiset(bpe.decode(encoded, vocabulary)) == to_multiset(
        (i, text.encode()) for i, text in rows
    )
    assert to_multiset(bpe.round_trip(docs, vocabulary)) == to_multiset(
        (i, np.array(library.encode_ordinary(text), "<u4").tobytes(), text.encode())
        for i, text in rows
    )


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert bpe.round_trip(docs, vocabulary).first().decoded == "a�b".encode()


def test_decode_accepts_null_lists_and_rejects_unknown_ids(vocabulary):
    codec = bpe.Codec(vocabulary)
    dtype = pa.list_(pa.int32())
    assert codec.decode(pa.array([None, [], [0]], dtype)).to_pylist() == [
        b"",
        b"",
        b"!",
    ]
    with pytest.raises(ValueError, match="99999"):
        codec.decode(pa.array([[1, 99999]], dtype))
