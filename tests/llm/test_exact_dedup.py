import hashlib
import re
from collections import defaultdict

import pytest

from tagtide.llm import exact_dedup
from tests.llm.corpora import (
    assert_filtered,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    random_text,
)

ROWS = [
    *make_edge_case_rows(),
    *(
        (i, "flood" + " \t\r\x0b"[: 1 + i % 4] + "of copies")
        for i in range(300, 200, -1)
    ),
    *((i, random_text(i % 70, 5)) for i in range(100)),
    (500, "flood of copies"),
    (501, "Flood of copies"),
    (502, "flood of copies\n"),
]


def group_ids_by_digest() -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        normalized_text = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[hashlib.sha256(normalized_text.encode()).hexdigest()].append(doc_id)
    return {
        digest: sorted(ids, key=lambda i: (i is None, i))
        for digest, ids in groups.items()
    }


@pytest.mark.parametrize("counters", [1, 8, exact_dedup.NUM_COUNTERS])
def test_duplicate_groups_match_reference_regardless_of_heavy_hitter_count(
    spark, counters
):
    expected = [
        (doc_id, ids[0], len(ids), doc_id == ids[0], digest)
        for digest, ids in group_ids_by_digest().items()
        for doc_id in ids
    ]
    assert to_multiset(
        exact_dedup.find_exact_duplicate_groups(
            make_documents_df(spark, ROWS), counters
        )
    ) == to_multiset(expected)


def test_only_verified_heavy_hitters_are_broadcast(spark):
    docs_df = make_documents_df(spark, ROWS).dropna(subset="text")
    digests_df = docs_df.select(
        "doc_id", exact_dedup.hash_normalized_text(docs_df.text).alias("text_sha256")
    )
    heavy_hitters_df = exact_dedup.find_heavy_hitter_groups(digests_df, counters=8)
    assert to_multiset(heavy_hitters_df.select("keep_id", "group_size")) == to_multiset(
        [(201, 100)]
    )


@pytest.mark.parametrize("counters", [8, exact_dedup.NUM_COUNTERS])
def test_keeps_one_row_per_duplicate_group(spark, counters):
    docs_df = make_documents_df(spark, ROWS)
    expected_ids = [ids[0] for ids in group_ids_by_digest().values()]
    assert_filtered(
        exact_dedup.drop_exact_duplicates(docs_df, counters), docs_df, expected_ids
    )
