import re

import pytest

from tagtide.llm import decontamination
from tagtide.operators.lookup import BROADCAST_BYTES_CONF
from tests.llm.corpora import (
    assert_filtered,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    random_words,
)
from tests.samples import configured

QUESTION = random_words(1, 20)
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (10, " ".join(QUESTION)),
    (9, ", ".join(QUESTION[5:])),
    (2, "Short ITEM é"),
    (3, QUESTION[0] + " alone"),
    (4, "..."),
    (5, None),
    (None, "nameless"),
]
ROWS = [
    *make_edge_case_rows(),
    (1, " ".join(QUESTION)),
    (2, " ".join(QUESTION[:12])),
    (3, random_text(2, 247) + "\n" + "--".join(QUESTION[:13])),
    (4, random_text(2, 248) + "\n" + "--".join(QUESTION[:13])),
    (5, "(a SHORT item é, short item É; short item é) b"),
    (5, "(a SHORT item é, short item É; short item é) b"),
    (6, "nameless"),
    (None, "ends with " + QUESTION[0] + " alone"),
]


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def scan(doc_id, text) -> tuple:
    tokens = split(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = split(item)
        ngram_size = min(13, len(item))
        ngrams = [
            item[i : i + ngram_size]
            for i in range(len(item) - ngram_size + 1)
            if ngram_size
        ]
        for i in range(len(tokens)):
            if tokens[i : i + ngram_size] in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.add(item_id)
    sorted_item_ids = sorted(
        str(matched_id) for matched_id in matched_item_ids - {None}
    )
    return (
        doc_id,
        len(tokens),
        sorted(matched_positions),
        sorted_item_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(tokens),
    )


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("budget", [10**8, 2500])
def test_contamination_matches_naive_scan_with_single_or_multiple_broadcasts(
    spark, benchmark, budget
):
    with configured(spark, {BROADCAST_BYTES_CONF: str(budget)}):
        result_df = decontamination.measure_contamination(
            make_documents_df(spark, ROWS), benchmark
        )
    assert to_multiset(result_df) == to_multiset(scan(*row) for row in ROWS)


def test_drops_contaminated_documents(spark, benchmark):
    docs_df = make_documents_df(spark, ROWS)
    clean_ids = [doc_id for doc_id, text in ROWS if not scan(doc_id, text)[-1]]
    assert 4 in clean_ids and 3 not in clean_ids
    assert_filtered(
        decontamination.drop_contaminated(docs_df, benchmark), docs_df, clean_ids
    )


def test_removes_benchmark_spans(spark, benchmark):
    docs_df = make_documents_df(
        spark, [(1, "(a SHORT item é, b; short item é) c"), (2, None), (3, " clean ")]
    )
    result_df = decontamination.remove_benchmark_spans(docs_df, benchmark)
    assert result_df.dtypes == docs_df.dtypes
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        [(1, "(a b; c"), (2, None), (3, " clean ")]
    )


def test_empty_benchmark_keeps_all_documents(spark, benchmark):
    docs_df = make_documents_df(spark, ROWS)
    filtered_df = decontamination.drop_contaminated(docs_df, benchmark.limit(0))
    assert_filtered(filtered_df, docs_df, [doc_id for doc_id, _ in ROWS])
