import random
import re

from tagtide.llm.batches import TextBatch
from tagtide.llm.license_texts import PHRASES, TEMPLATES
from tagtide.llm.licenses import LicenseScanner, SuffixAutomaton, scan_licenses
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    random_text,
)

MIT = dict(TEMPLATES)["mit"]


def test_matching_statistics_agree_with_naive_substring_search():
    rng = random.Random(0)
    for _ in range(200):
        sequences = [
            bytes(rng.choices(range(3), k=rng.randint(0, 12))) for _ in range(3)
        ]
        text = bytes(rng.choices(range(4), k=30))
        automaton = SuffixAutomaton(sequences)
        known_tokens = [
            (i, token) for i, token in enumerate(text) if token in b"".join(sequences)
        ]
        for end, state, length in automaton.matching_statistics(known_tokens):
            suffixes = (text[start : end + 1] for start in range(end + 1))
            longest_match = next(
                suffix
                for suffix in suffixes
                if any(suffix in sequence for sequence in sequences)
            )
            assert length == len(longest_match)
            assert automaton.ends[state] == [
                (sequence_index, stop)
                for sequence_index, sequence in enumerate(sequences)
                for stop in range(len(sequence) + 1)
                if sequence[:stop].endswith(longest_match)
            ]


def test_finds_all_phrase_occurrences(spark):
    vocabulary = "CC cc BY by nc GNU general-public license all_rights reserved réserved the x".split()
    rng = random.Random(1)
    rows = [
        *make_edge_case_rows(),
        *((i, " ".join(rng.choices(vocabulary, k=40))) for i in range(200)),
    ]
    expected = []
    for doc_id, text in rows:
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        occurrences = [
            (i, label)
            for i in range(len(words))
            for label, phrase in PHRASES
            if words[i : i + phrase.count(" ") + 1] == phrase.encode().split()
        ]
        expected.append((doc_id, len(words), occurrences, float(bool(occurrences))))
    actual = scan_licenses(make_documents_df(spark, rows)).collect()
    assert to_multiset(
        (r.doc_id, r.n_words, [*map(tuple, r.places)], r.score) for r in actual
    ) == to_multiset(expected)


def test_modified_license_matches_are_chained_into_one_span():
    modified_license = MIT.replace("any person", "Example Ltd and its staff").replace(
        "sublicense, ", ""
    )
    (result,) = LicenseScanner().scan(
        TextBatch.of(
            [f"{random_text(1, 50)}\n{modified_license}\n{random_text(2, 50)}"]
        )
    )
    ((start, stop, label, coverage),) = result["spans"]
    assert (start, stop, label) == (50, result["n_words"] - 50, "mit")
    assert 0.9 < coverage == result["score"] < 1


def test_reordered_or_distant_fragments_do_not_match_license():
    lines = MIT.splitlines()
    texts = [
        "\n".join(reversed(lines)),
        f" {random_text(3, 40)} ".join(lines),
        "Apache License, Version 1.0",
    ]
    for result in LicenseScanner().scan(TextBatch.of(texts)):
        assert result["spans"] == [] and result["score"] < 0.5


def test_finds_license_name_inside_longer_match_of_another_template():
    (result,) = LicenseScanner().scan(
        TextBatch.of(["Licensed under the Apache License, Version 2.0."])
    )
    assert result["spans"] == [(3, 8, "apache-2.0", 1.0)]
