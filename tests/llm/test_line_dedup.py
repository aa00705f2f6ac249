import base64
import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import line_dedup
from tagtide.llm.batches import TextBatch
from tagtide.llm.edit_keys import sample_keys
from tagtide.storage import scratch
from tests.costs import measured_cost
from tests.llm.corpora import (
    to_multiset,
    replace_random_words,
    brute_force_components,
    make_documents_df,
    collect_in_corpus_order,
    make_edge_case_rows,
    random_text,
    random_words,
)
from tests.samples import configured


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


def normalise(line: str) -> str:
    tokens = re.findall(
        rb"[a-z0-9\x80-\xff]+", re.sub(rb"\d", b"0", line.encode().lower())
    )
    return b" ".join(tokens).decode()


def fingerprint_bits(lines: list[str], **overrides: int) -> np.ndarray:
    fingerprints = line_dedup.Lines(TextBatch.of(lines)).fingerprints(
        line_dedup.LineDedup(**overrides)
    )
    return np.unpackbits(fingerprints, axis=1)


@settings(max_examples=400, deadline=None, database=None)
@given(
    *[st.lists(st.sampled_from([*"abé", "a longer piece"]), max_size=14).map("".join)]
    * 2
)
def test_edit_distance_check_is_exact(a, b):
    distance = levenshtein(a, b)
    assert line_dedup.within_edits(a, b, distance) and not line_dedup.within_edits(
        a, b, distance - 1
    )


def test_fingerprint_is_weighted_majority_of_all_distinct_words_when_quorum_is_not_reached():
    for count in (2, 36, 37, 500):
        vocabulary = sorted({*random_words(count, count), "x" * 40})
        weights = np.array(
            [min((len(word.encode()) + 1) // 2, 7) for word in vocabulary]
        )
        majority = 2 * weights @ fingerprint_bits(vocabulary) > weights.sum()
        line = " ".join(vocabulary + vocabulary[:1] * 9)
        assert (fingerprint_bits([line], quorum=10**6)[0] == majority).all()


def test_each_block_is_weighted_majority_of_word_subset_reaching_quorum():
    vocabulary = random_words(3, 12)
    weights = np.array([min((len(word.encode()) + 1) // 2, 7) for word in vocabulary])
    subset_weights = np.array(list(product((0, 1), repeat=len(vocabulary)))) * weights
    subset_weights = subset_weights[
        subset_weights.sum(axis=1) >= line_dedup.LineDedup.quorum
    ]
    majorities = 2 * subset_weights @ fingerprint_bits(vocabulary) > subset_weights.sum(
        axis=1, keepdims=True
    )
    block_matches = (
        (majorities == fingerprint_bits([" ".join(vocabulary)]))
        .reshape(-1, 8, 32)
        .all(axis=2)
    )
    assert block_matches.any(axis=0).all() and not block_matches.all(axis=1).any()


@pytest.mark.parametrize("n_words, share", [(10, 0.7), (20, 0.85), (80, 0.9)])
def test_lines_differing_by_one_word_usually_share_a_fingerprint_block(n_words, share):
    lines = [random_text(seed, n_words) for seed in range(1, 301)]
    edited_lines = [
        replace_random_words(line, seed, 1) for seed, line in enumerate(lines, 1000)
    ]
    bits = fingerprint_bits(lines)

    def compute_collision_rate(other_bits: np.ndarray) -> float:
        return (bits == other_bits).reshape(-1, 8, 32).all(axis=2).any(axis=1).mean()

    assert compute_collision_rate(fingerprint_bits(edited_lines)) > share
    assert compute_collision_rate(np.roll(bits, 1, axis=0)) == 0


def test_removed_lines_match_brute_force_comparison(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "Posted 2019-03-04, by Admin\n\n---\nposted 2021/11/30 by admin.\r\n---\n"),
        *(
            (
                10 + i,
                f"{random_text(50 + i, 12)}\n{replace_random_words(random_text(1, 40), i + 1, i % 4)}",
            )
            for i in range(40)
        ),
        (60, " ".join(reversed(random_words(1, 40)))),
    ]
    docs_df = make_documents_df(spark, rows)
    ordered_rows = collect_in_corpus_order(docs_df)
    occurrences = [
        (row, line_number, normalise(line))
        for row in dict.fromkeys(ordered_rows)
        for line_number, line in enumerate(row[1].split("\n"))
        if normalise(line)
    ]
    lines = [line for _, _, line in occurrences]
    bigram_counts = [Counter(pairwise(line)) for line in lines]

    def is_similar(a: int, b: int) -> bool:
        max_edits = max(len(lines[a]), len(lines[b])) // 5
        if abs(len(lines[a]) - len(lines[b])) > max_edits:
            return False
        # A single edit removes at most two character bigrams.
        if (bigram_counts[a] - bigram_counts[b]).total() > 2 * max_edits:
            return False
        return lines[a] == lines[b] or levenshtein(lines[a], lines[b]) <= max_edits

    duplicate_positions = {
        occurrences[i][:2]
        for i, root in enumerate(brute_force_components(len(lines), is_similar))
        if root != i
    }
    expected = []
    for row in ordered_rows:
        numbered_lines = list(enumerate(row[1].split("\n")))
        deduplicated_text = "\n".join(
            line
            for line_number, line in numbered_lines
            if (row, line_number) not in duplicate_positions
        )
        expected.append(
            (
                row[0],
                len(numbered_lines),
                [n for n, _ in numbered_lines if (row, n) in duplicate_positions],
                deduplicated_text,
            )
        )
    actual = line_dedup.remove_repeated_lines(docs_df).collect()
    assert to_multiset(actual) == to_multiset(expected)

    removed_by_id = {row.doc_id: row.removed_lines for row in actual}
    assert (removed_by_id[1], removed_by_id[10], removed_by_id[60]) == ([3], [], [])
    assert sum(removed_by_id[10 + i] == [1] for i in range(40) if i % 4) == 30


def count_missed_duplicates(spark, pairs: list[tuple[str, str]]) -> int:
    """Count near-duplicate line pairs (one per document) whose second line is not removed."""
    assert all(
        line_dedup.within_edits(a, b, max(len(a), len(b)) // 5) for a, b in pairs
    )
    docs_df = make_documents_df(spark, list(enumerate(map("\n".join, pairs))))
    result_rows = line_dedup.remove_repeated_lines(docs_df).collect()
    return sum(1 not in row.removed_lines for row in result_rows)


def test_removes_lines_with_word_edits_up_to_threshold(spark):
    pairs = []
    for seed, n_words in enumerate([10, 20, 40, 80] * 75, 1):
        line = random_text(seed, n_words)
        variants = (
            replace_random_words(line, 1000 + seed, num_edits)
            for num_edits in range(n_words // 3, 0, -1)
        )
        near_duplicates = (
            variant
            for variant in variants
            if line_dedup.within_edits(line, variant, len(line) // 5)
        )
        pairs.append((line, next(near_duplicates)))
    assert count_missed_duplicates(spark, pairs) <= 0.05 * len(pairs)


def test_removes_all_near_duplicates_of_short_lines_and_lines_without_spaces(spark):
    # Synthetic strings of Latin and Chinese characters, deliberately corrupted for this test.
    rng, pairs = random.Random(1), []
    latin = "abcdefghijklmnopqrstuvwxy"
    chinese = [chr(0x4E00 + i) for i in range(500)]
    cases = [*((latin, size, size // 5) for size in range(5, 20)), (chinese, 80, 2)]
    for alphabet, size, num_edits in cases * 10:
        chars = rng.choices(alphabet, k=size)
        line = "".join(chars)
        for position in rng.sample(range(size), num_edits):
            chars[position] = rng.choice(["", "z"])
        pairs.append((line, "".join(chars)))
    assert count_missed_duplicates(spark, pairs) == 0


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aZ7é中 .\0\n", max_size=12), max_size=5))
def test_batched_texts_are_normalised_line_by_line(texts):
    lines = [normalise(line) for text in texts for line in text.split("\n")]
    assert line_dedup.Lines(TextBatch.of(texts)).normalised().to_pylist() == list(
        filter(None, lines)
    )


def test_sampled_keys_are_independent_of_other_lines_in_batch():
    lines = [random_text(seed, seed) for seed in range(1, 120)]
    individual_keys = np.hstack([sample_keys([line], 6, 5, [2]) for line in lines])
    assert (
        sample_keys(lines, 6, 5, [0, 1, 2])[-len(individual_keys) :] == individual_keys
    ).all()


def test_search_does_not_shuffle_text_of_lines_without_candidates(
    spark, monkeypatch, tmp_path
):
    costs = []
    original_write_table = scratch._write_table
    unused_conf_key = "spark.tagtide.unused"

    def write_table_spy(*args, **kwargs):
        with measured_cost(spark, tmp_path) as cost:
            costs.append(cost)
            return original_write_table(*args, **kwargs)

    monkeypatch.setattr(scratch, "_write_table", write_table_spy)
    monkeypatch.setattr(scratch, "_SHUFFLE_CLEANUP_SETTING", unused_conf_key)
    # Synthetic lines of random letters and digits, which are largely incompressible.
    rng = random.Random(1)
    lines = [base64.b64encode(rng.randbytes(7500)).decode() for _ in range(300)]
    docs_df = scratch.checkpoint_reliably(
        make_documents_df(spark, list(enumerate([*lines, lines[0]])))
    )
    with configured(spark, {unused_conf_key: "false"}):
        result_df = line_dedup.remove_repeated_lines(docs_df)
    assert 0 < sum(cost.shuffled_bytes for cost in costs) < sum(map(len, lines)) / 3
    assert [row.doc_id for row in result_df.collect() if row.removed_lines] == [300]


def test_lines_with_single_candidate_are_deduplicated_without_per_bucket_rows(
    spark, monkeypatch
):
    membership_counts = []
    original_link_similar = line_dedup.link_similar

    def link_similar_spy(items_df, *args, **kwargs):
        membership_counts.append(items_df.selectExpr("explode(buckets)").count())
        return original_link_similar(items_df, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "link_similar", link_similar_spy)
    # Synthetic lines of random letters, each paired with a deliberately truncated copy.
    rng = random.Random(1)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=90)) for _ in range(200)
    ]
    original_conf = spark.conf.getAll
    assert count_missed_duplicates(spark, [(line, line[:-3]) for line in lines]) == 0
    assert membership_counts == [0]
    assert [
        key for key in spark.conf.getAll if "Join" in key and key not in original_conf
    ] == []
