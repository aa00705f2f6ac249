"""The insults, obfuscated variants and low-quality texts here are synthetic test data."""

import random

import numpy as np
import pytest

from tagtide.llm import deobfuscation, labelled, quality, toxicity
from tagtide.llm.batches import TextBatch
from tagtide.storage.scratch import Workspace
from tests.llm.corpora import (
    assert_filtered,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    random_words,
)

INSULTS = ["idiot", "moron", "loser", "stupid"]
# Oversample the article "a", which is far more frequent than other words in English.
VOCABULARY = [*random_words(0, 300), "all", "good", "you", "are", "hello", *["a"] * 10]
OBFUSCATED_TEXTS = {
    "you 1d10t!": "you idiot!",
    "$TUP1D, l0s3r": "stupid, loser",
    "you are a m o r o n, hello": "you are a moron, hello",
    "i.d.i.o.t": "idiot",
    "stuuuuupiiid loooser": "stupid loser",
    "m-0-r-0-n stu.pid": "moron stupid",
}


def make_sentence(seed: int, num_insults: int = 0) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=rng.randint(20, 80)) + rng.sample(
        INSULTS, num_insults
    )
    return " ".join(rng.sample(words, len(words))).capitalize() + "."


def make_low_quality_text(seed: int) -> str:
    words = make_sentence(seed).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        "".join(f"{w} " * 9 for w in words),
    ][seed % 3]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            *((i, make_sentence(i, int(i % 4 == 0))) for i in range(400)),
        ],
    )
    labels = [
        (None, 1),
        (1001, None),
        (1005, 0),
        (5000, 1),
        *((i, int(i % 4 == 0)) for i in range(400)),
    ]
    return toxicity.fit_toxicity(docs_df, make_labels_df(spark, labels))


def restore_texts(model, texts: list[str]) -> list[str]:
    return model.restorer.restore(TextBatch.of(texts)).to_arrow().to_pylist()


def test_restores_obfuscated_text(model):
    assert restore_texts(model, list(OBFUSCATED_TEXTS)) == list(
        OBFUSCATED_TEXTS.values()
    )


def test_plain_text_is_only_lowercased(model):
    texts = ["", "Hello, all good!", "In 2015: 3 + 4 = 7, $10.", "ÉÑ 😀\n日本語", ""]
    assert restore_texts(model, texts) == [text.lower() for text in texts]


def test_decoder_selects_minimum_cost_path(model):
    ngram_costs = model.restorer._costs
    for word in ("1d!0tt", "l0os3.r", "a1|1", "h e l l 0"):
        code_points = np.array([ord(char) for char in word], np.int32)
        path_costs = {"": 0}
        for candidates, costs in zip(
            *deobfuscation._build_lattice(code_points, np.array([0, len(word)]))
        ):
            options = [
                (chr(cp) if cp > 0 else "", int(c))
                for cp, c in zip(candidates, costs)
                if c >= 0
            ]
            extended_paths = [
                (cost + step_cost, text + char)
                for text, cost in path_costs.items()
                for char, step_cost in options
            ]
            path_costs = {
                text: cost for cost, text in sorted(extended_paths, reverse=True)
            }
        for text in path_costs:
            ngrams = deobfuscation.encode_ngrams(TextBatch.of([text]))
            path_costs[text] += int(
                ngram_costs[ngrams if text[-1].isalnum() else ngrams[:-1]].sum()
            )
        assert path_costs[restore_texts(model, [word])[0]] == min(path_costs.values())


def test_drops_unseen_and_obfuscated_toxic_documents_and_keeps_clean_rows(spark, model):
    clean_rows = [
        *make_edge_case_rows(),
        *((i, make_sentence(i)) for i in range(500, 550)),
    ]
    clean_rows.append((550, "Do not lose that idiom."))
    toxic_rows = [(i, make_sentence(i, 1)) for i in range(600, 620)]
    toxic_rows += [
        (700 + i, f"{make_sentence(i)} {text}")
        for i, text in enumerate(OBFUSCATED_TEXTS)
    ]
    toxic_rows.append(
        (800, " ".join(make_sentence(i) for i in range(1000, 1500)) + " Idiot.")
    )
    docs_df = make_documents_df(spark, clean_rows + toxic_rows)
    assert_filtered(
        toxicity.drop_toxic(docs_df, model),
        docs_df,
        [doc_id for doc_id, _ in clean_rows],
    )


def test_ambiguous_word_is_toxic_only_when_repeated(spark):
    def make_text(seed: int, num_repeats: int) -> str:
        return " ".join(
            [
                make_sentence(seed),
                *(f"{word} trash" for word in VOCABULARY[:num_repeats]),
            ]
        )

    def get_repeat_count(i: int) -> int:
        return {0: 4, 1: 1, 2: 1}.get(i % 8, 0)

    docs_df = make_documents_df(
        spark, [(i, make_text(i, get_repeat_count(i))) for i in range(400)]
    )
    labels_df = make_labels_df(
        spark, [(i, int(get_repeat_count(i) > 1)) for i in range(400)]
    )
    toxicity_model = toxicity.fit_toxicity(docs_df, labels_df)
    unseen_texts = [
        make_text(500, 3),
        make_text(501, 1),
        "\n".join([make_text(502, 1)] * 5),
        make_text(503, 0),
    ]
    assert (
        toxicity_model.scores(TextBatch.of(unseen_texts)).to_numpy() >= 0.5
    ).tolist() == [True, *[False] * 3]


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = ["", "idiot idiot", make_sentence(1, 2), "!", make_sentence(2), "moron"]
    individual_scores = [
        model.scores(TextBatch.of([text]))[0].as_py() for text in texts
    ]
    assert model.scores(TextBatch.of(texts)).to_pylist() == individual_scores


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scores = toxicity.score_toxicity(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert to_multiset(
        (row.doc_id, 0 <= row.score < 0.5) for row in scores
    ) == to_multiset((i, True) for i, _ in make_edge_case_rows())


def test_distinguishes_low_quality_text_from_prose(spark):
    rows = [
        (i, make_sentence(i) if i % 4 else make_low_quality_text(i)) for i in range(600)
    ]
    docs_df = make_documents_df(spark, [*make_edge_case_rows(), *rows])
    labels_df = make_labels_df(spark, [(i, int(i % 4 > 0)) for i in range(300)])
    quality_model = quality.fit_quality(docs_df, labels_df, max_examples=200)
    assert quality_model.vectors.shape == (200, quality.DIMENSIONS)
    scores = quality.score_quality(docs_df, quality_model).collect()
    assert len(scores) == len(rows) + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    score_by_id = dict(scores)
    assert [score_by_id[i] >= 0.5 for i in range(300, 600)] == [
        i % 4 > 0 for i in range(300, 600)
    ]
    assert score_by_id[1001] == score_by_id[1002] == quality_model.labels.mean()


def test_knn_predictions_match_full_sort():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(20, 8))
    vectors = rng.normal(size=(100, 8))
    labels = rng.integers(0, 2, 100)
    for query, score in zip(queries, quality.predict_knn(queries, vectors, labels, 5)):
        nearest = np.argsort(vectors @ query)[-5:]
        assert score == pytest.approx(
            np.average(labels[nearest], weights=vectors[nearest] @ query)
        )
    tied_scores = quality.predict_knn(
        np.ones((1, 1)), np.ones((4, 1)), np.array([1, 0, 0, 0]), 1
    )
    assert tied_scores.tolist() == [0.25]


def test_samples_one_example_per_document_with_majority_label(spark):
    docs_df = make_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = make_labels_df(
        spark, [(1, 0), (1, 0), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (9, 1)]
    )
    with Workspace(spark) as workspace:
        assert to_multiset(
            labelled.sample_examples(docs_df, labels_df, 10, workspace)
        ) == to_multiset([(1, 0, "b"), (2, 1, "")])


def test_empty_labels_yield_no_toxic_documents_and_neutral_quality_scores(spark):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    labels_df = make_labels_df(spark, [])
    assert (
        toxicity.drop_toxic(docs_df, toxicity.fit_toxicity(docs_df, labels_df)).count()
        == 2
    )
    assert to_multiset(
        quality.score_quality(docs_df, quality.fit_quality(docs_df, labels_df))
    ) == to_multiset([(1, 0.5), (2, 0.5)])
