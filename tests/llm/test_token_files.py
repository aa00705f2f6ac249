import numpy as np
import pytest
from tokenizers import Tokenizer

from tagtide.llm import range_coder, token_files
from tagtide.llm.pretokens import resolve_tokenizer_path
from tagtide.llm.queries import TOKENIZER
from tagtide.llm.range_coder import BLOCK_IDS, CorruptBlockError
from tests.llm.corpora import (
    make_documents_df,
    collect_in_corpus_order,
    make_edge_case_rows,
    random_text,
    random_mixed_char_texts,
)

RNG = np.random.default_rng(0)
SEQUENCES = {
    "none": np.zeros(0, int),
    "one": np.array([7]),
    "constant": np.full(BLOCK_IDS, 3),
    "all different": RNG.permutation(200_000)[: BLOCK_IDS + 1],
    # Short repeating cycles that alternately increase the weight of the two context orders.
    "stuttering": np.concatenate(
        [
            np.tile(np.random.default_rng(n).integers(0, 300, 1 + n % 8), n % 59)
            for n in range(3000)
        ]
    ),
    "long tail": np.minimum(RNG.zipf(1.3, 5 * BLOCK_IDS - 9), 50_000),
}


def bits_per_id(ids: np.ndarray) -> float:
    return 8 * sum(map(len, range_coder.encode(ids))) / len(ids)


@pytest.mark.parametrize("name", SEQUENCES)
def test_encode_decode_round_trip(name):
    assert (
        range_coder.decode(range_coder.encode(SEQUENCES[name])).tolist()
        == SEQUENCES[name].tolist()
    )


def test_blocks_are_independent():
    ids = SEQUENCES["long tail"]
    blocks = range_coder.encode(ids)
    assert range_coder.encode(ids[4 * BLOCK_IDS :]) == blocks[4:]
    expected = [*ids[4 * BLOCK_IDS :], *ids[BLOCK_IDS : 2 * BLOCK_IDS]]
    assert range_coder.decode([blocks[4], blocks[1]]).tolist() == expected


def test_each_context_order_improves_compression():
    order0_ids = RNG.choice(64, BLOCK_IDS, p=[0.2] * 4 + [0.2 / 60] * 60)
    assert bits_per_id(order0_ids) < 4.2
    context_ids = RNG.integers(0, 64, BLOCK_IDS // 2)
    order1_ids = np.column_stack([context_ids, context_ids + 64]).ravel()
    assert bits_per_id(order1_ids) < 5
    order2_ids = np.tile(RNG.integers(0, 32, 128), BLOCK_IDS // 128)
    assert bits_per_id(order2_ids) < 1.8


@pytest.mark.parametrize("place", [0, 2, 5, 20, 1500, -20])
def test_decode_detects_corrupt_block(place):
    # Corrupt a single byte of the block.
    block = bytearray(range_coder.encode(SEQUENCES["long tail"][:BLOCK_IDS])[0])
    block[place] ^= 0x11
    with pytest.raises(CorruptBlockError):
        range_coder.decode([bytes(block)])


def test_token_files_match_reference_tokenizer_in_document_order(spark, tmp_path):
    rows = [*make_edge_case_rows(), *enumerate(random_mixed_char_texts(600))]
    rows += [(2000 + i, random_text(i % 2, 3000) * 30) for i in range(4)]
    docs_df = make_documents_df(spark, rows)
    output_dir = str(tmp_path / "tokens")
    token_files.write_token_files(
        docs_df, output_dir, resolve_tokenizer_path(TOKENIZER), 2, segment_ids=1000
    )
    segments = spark.read.parquet(output_dir).select("shard").collect()
    assert 1 < len(set(segments)) < len(segments)

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    tokenizer.encode_special_tokens = True
    expected, offset = [], 0
    for doc_id, text in collect_in_corpus_order(docs_df):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, offset, np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    actual = token_files.read_token_files(spark, output_dir).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[1]) == expected


def test_rejects_non_byte_level_tokenizer():
    with open(resolve_tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError, match="byte-level"):
            token_files.ChunkTokenizer(file.read())
