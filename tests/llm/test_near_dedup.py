import random
import re
from collections import Counter

import numpy as np
import pytest

from tagtide.llm import linking, near_dedup
from tagtide.storage.scratch import Workspace
from tests.llm.corpora import (
    assert_filtered,
    to_multiset,
    replace_random_words,
    brute_force_components,
    make_documents_df,
    collect_in_corpus_order,
    make_edge_case_rows,
    random_text,
)


def make_corpus_rows() -> list:
    edit_chain = [random_text(1, 200)]
    for step in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], step + 1, 2))
    return [
        *make_edge_case_rows(),
        *((50 - i, text) for i, text in enumerate(edit_chain)),
        *(
            (100 + i, replace_random_words(random_text(2, 150), 20 + i, i % 6))
            for i in range(60)
        ),
        *(
            (200 + i, random_text(200 + i, 40) + " " + random_text(3, 60))
            for i in range(20)
        ),
        (300, "Two words"),
        (301, "two, WORDS!"),
        (302, "two words more"),
        (303, "la " * 50),
        (304, "la " * 55),
        (305, "la " * 90),
    ]


def count_shingles(text: str) -> Counter:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()) or [text]
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force_clusters(rows: list) -> list[int]:
    shingle_counts = [count_shingles(text) for _, text in rows]
    doc_frequency = Counter(
        shingle for _, text in set(rows) for shingle in count_shingles(text)
    )
    idf = {
        n: int(near_dedup.idf(n, len(set(rows)))) for n in set(doc_frequency.values())
    }
    vectors = [
        {s: tf * idf[doc_frequency[s]] for s, tf in counts.items()}
        for counts in shingle_counts
    ]
    total_weights = [sum(vector.values()) for vector in vectors]

    def is_similar(a: int, b: int) -> bool:
        intersection = sum(
            min(vectors[a][s], vectors[b][s])
            for s in vectors[a].keys() & vectors[b].keys()
        )
        return (
            intersection / (total_weights[a] + total_weights[b] - intersection) >= 0.8
        )

    return brute_force_components(len(rows), is_similar)


def test_clusters_match_brute_force_comparison(spark):
    docs_df = make_documents_df(spark, make_corpus_rows())
    rows = collect_in_corpus_order(docs_df)
    roots = brute_force_clusters(rows)
    expected = [
        (row[0], rows[root][0], roots.count(root), row == rows[root])
        for row, root in zip(rows, roots)
    ]
    assert {
        (42, 42, 9, True),
        (304, 303, 2, False),
        (305, 305, 1, True),
        (201, 201, 1, True),
    } <= set(expected)
    assert to_multiset(near_dedup.near_duplicate_classes(docs_df)) == to_multiset(
        expected
    )
    assert_filtered(
        near_dedup.drop_near_duplicates(docs_df),
        docs_df,
        [rows[root][0] for root in set(roots)],
    )


@pytest.mark.parametrize("size", [3, 40, 1500])
def test_signature_match_rate_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    keys = rng.integers(0, 2**64, size, np.uint64)
    a, b = rng.integers(1000, 9000, (2, size))
    sampler = near_dedup.WeightedSampler(2000, seed=1)
    match_rate = np.mean(
        sampler.signature(keys, a) == sampler.signature(keys[::-1].copy(), b[::-1])
    )
    assert match_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04
    )


@pytest.mark.parametrize("side_bytes", [linking.SIDE_BYTES, 30_000])
def test_pivots_and_tiling_preserve_all_links_within_buckets(
    spark, monkeypatch, side_bytes
):
    monkeypatch.setattr(linking, "SIDE_BYTES", side_bytes)
    rng = random.Random(0)
    values = [rng.choice([0, rng.randrange(250)]) for _ in range(240)]
    buckets = [
        [rng.randrange(3), 10 + rng.randrange(4), 20 + rng.randrange(90)]
        for _ in values
    ]
    rows = [(node, buckets[node], bytes([value])) for node, value in enumerate(values)]
    items_df = spark.createDataFrame(
        rows, "node long, buckets array<long>, payload binary"
    )

    def make_comparator(payloads):
        payload_values = np.array([payload[0] for payload in payloads])
        return (
            lambda index, other_indices: abs(
                payload_values[other_indices] - payload_values[index]
            )
            <= 2
        )

    with Workspace(spark) as workspace:
        component_by_node = dict(
            linking.link_similar(items_df, make_comparator, workspace).collect()
        )
    labels = [component_by_node[node] for node in range(len(values))]
    expected = brute_force_components(
        len(values),
        lambda a, b: abs(values[a] - values[b]) <= 2
        and bool({*buckets[a]} & {*buckets[b]}),
    )
    assert [labels.index(label) for label in labels] == expected
