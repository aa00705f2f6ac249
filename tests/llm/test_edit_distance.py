import random

import numpy as np
import pytest

from tagtide.llm.edit_distance import pairs_within_edits, within_edits


def levenshtein(a: str, b: str) -> int:
    offsets = np.arange(len(b) + 1)
    code_points = np.array([ord(char) for char in b])
    row = offsets
    for i, char in enumerate(a, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


@pytest.mark.parametrize("alphabet", ["ab", "a" * 200 + "b", "abcdefgh é中😀"], ids=len)
@pytest.mark.parametrize("longest", [6, 90, 900])
def test_batched_edit_distance_check_is_exact(alphabet, longest):
    # Synthetic strings, deliberately corrupted for this test.
    rng, texts = random.Random(1), []
    for _ in range(150):
        chars = rng.choices(alphabet, k=rng.randrange(longest))
        texts.append("".join(chars))
        max_edit_length = rng.choice([2, longest // 3])
        for _ in range(rng.randrange(longest // max_edit_length)):
            start = rng.randint(0, len(chars))
            num_inserted = rng.randint(0, max_edit_length)
            chars[start : start + rng.randint(0, max_edit_length)] = rng.choices(
                alphabet, k=num_inserted
            )
        texts.append("".join(chars))
    distances = np.array([levenshtein(a, b) for a, b in zip(texts[::2], texts[1::2])])
    left_indices = np.tile(np.arange(0, 300, 2), 4)
    margins = np.repeat([-9, -1, 0, 70], 150)
    actual = pairs_within_edits(
        texts, left_indices, left_indices + 1, np.tile(distances, 4) + margins
    )
    assert actual.tolist() == (margins >= 0).tolist()


@pytest.mark.parametrize(
    "alphabet", ["abcdefgh ", "éèũŨ中丮席😀😁"], ids=["ascii", "shared bytes"]
)
def test_near_duplicates_match_at_exact_edit_distance_but_not_below(alphabet):
    # Synthetic strings, deliberately corrupted for this test.
    rng, texts = random.Random(2), []
    for _ in range(400):
        chars = rng.choices(alphabet, k=rng.randrange(10, 200))
        texts.append("".join(chars))
        for position in rng.sample(range(len(chars)), rng.randrange(5)):
            chars[position] = "".join(rng.choices(alphabet, k=rng.randrange(3)))
        texts.append("".join(chars))
    distances = np.array([levenshtein(a, b) for a, b in zip(texts[::2], texts[1::2])])
    left_indices = np.arange(0, 800, 2)
    assert pairs_within_edits(texts, left_indices, left_indices + 1, distances).all()
    assert not pairs_within_edits(
        texts, left_indices, left_indices + 1, distances - 1
    ).any()


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh é中😀"], ids=len)
def test_edit_distance_check_is_exact_for_long_texts_with_moved_and_inserted_passages(
    alphabet,
):
    # Synthetic strings, deliberately corrupted for this test.
    rng = random.Random(3)
    for _ in range(100):
        passages = [
            "".join(rng.choices(alphabet, k=rng.randrange(90))) for _ in range(12)
        ]
        a = "".join(passage for passage in passages if rng.random() < 0.8)
        passages.insert(rng.randrange(12), passages.pop(rng.randrange(12)))
        b = "".join(passage for passage in passages if rng.random() < 0.8)
        distance = levenshtein(a, b)
        assert within_edits(a, b, distance) and not within_edits(a, b, distance - 1)
