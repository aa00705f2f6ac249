import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import repeats, suffix_dedup
from tagtide.llm.suffix_array import build_plcp_array, build_suffix_array
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    collect_in_corpus_order,
    make_edge_case_rows,
    random_text,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\x00", b"a", b"ab", b"aab", b"\xff"]), max_size=80).map(
        b"".join
    )
)
def test_suffix_and_plcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    expected_order = sorted(range(len(text)), key=lambda i: text[i:])
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected_order
    expected_lcp = [
        len(commonprefix([text[i:], text[j:]]))
        for i, j in zip(expected_order, [len(text), *expected_order])
    ]
    assert build_plcp_array(data, suffix_array)[expected_order].tolist() == expected_lcp


def assert_matches_naive_scan(docs_df, width: int) -> None:
    rows = collect_in_corpus_order(docs_df)
    seen_windows = set()
    expected_by_row = {}
    for doc_id, text in dict.fromkeys(rows):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen_windows:
                removal_mask[i : i + width] = b"x" * width
            seen_windows.add(data[i : i + width])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        expected_by_row[doc_id, text] = (doc_id, len(data), spans, retained_bytes)
    actual = suffix_dedup.remove_repeats(docs_df, width).collect()
    assert any(row.spans for row in actual)
    actual = [
        (row.doc_id, row.n_bytes, [*map(tuple, row.spans)], row.kept) for row in actual
    ]
    assert to_multiset(actual) == to_multiset(expected_by_row[row] for row in rows)


def test_remove_repeats_matches_naive_scan(spark):
    digits = "".join(random.Random(0).choices("0123456789", k=400))
    rows = [
        *make_edge_case_rows(),
        (9, digits),
        (3, f"<{digits[:99]}> [{digits[100:200]}] {digits[250:]}"),
        (4, random_text(1, 30) + "é" + random_text(2, 40) + "è" + random_text(2, 40)),
        (5, random_text(3, 9)),
        (6, random_text(4, 9)),
        (7, random_text(3, 9) + random_text(4, 9)),
        (8, "z" * 101),
        *(
            (
                100 + i,
                random_text(10 + i, 20) + random_text(5, 30) + random_text(i % 7, 10),
            )
            for i in range(60)
        ),
    ]
    assert_matches_naive_scan(make_documents_df(spark, rows), 100)


@pytest.mark.parametrize("width", [8, 21])
def test_results_are_unchanged_with_skewed_anchors_many_shards_and_multiple_shuffle_rounds(
    spark, monkeypatch, width
):
    monkeypatch.setattr(suffix_dedup, "CROWD", 2)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(repeats, "BUCKET_RECORDS", 700)
    monkeypatch.setattr(repeats, "CHUNK_RECORDS", 300)
    monkeypatch.setattr(repeats, "FAN_OUT", 3)
    rng = random.Random(width)
    rows = [
        (i, "".join(rng.choices(["ab", "ba", "aab", "é"], k=rng.randint(0, 90))))
        for i in range(200)
    ]
    assert_matches_naive_scan(make_documents_df(spark, rows, partitions=5), width)
