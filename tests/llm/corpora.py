"""Small synthetic corpora for the tests."""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagtide.llm import corpus

Rows = Sequence[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row doc version key node n score place first words lines number spans ids kept text_sha256 "
    "keep_id group_size label start hit_words pieces marks shard class_size n_rows"
).split()


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdfghklmnprstvaeiouéñ", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), n_edits),
        random_words(-seed, n_edits),
    ):
        words[index] = word
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, blanks, duplicate rows and ids, unusual characters and long texts."""
    duplicate_text = random_text(900, 60)
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\n"),
        (1004, "?!"),
        (1005, duplicate_text),
        (1005, duplicate_text),
        (1006, random_text(901, 60)),
        (1006, random_text(902, 60) + "\n" + random_text(901, 60)),
        (None, duplicate_text),
        (None, random_text(903, 40)),
        (None, None),
        (-7, "İß ΣΑΣ 😀😀 x　 \x00\x1c\x85\r\n\n  don't 12,5% 日本語 <|endoftext|>\n"),
        (2**62, random_text(904, 30_000)),
        (1007, "a" * 20_000),
        (1008, "ab" * 300 + " " * 500),
    ]


def make_documents_df(
    spark: SparkSession, rows: Rows, partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns to expose column name collisions."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(
        partitions
    )
    extra_cols = [lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS]
    return docs.select(
        "*", *extra_cols, lit(None).cast("string").alias("lang"), lit(1).alias("a.b")
    )


def collect_in_corpus_order(docs: DataFrame) -> list[tuple[int | None, str]]:
    """Collect all ``(doc_id, text)`` pairs, sorted by the corpus key columns."""
    return [
        tuple(row)
        for row in corpus.with_doc_key(docs)
        .orderBy(corpus.KEY_COLUMNS)
        .select("doc_id", "text")
        .collect()
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(repr(tuple(row)) for row in rows)


def assert_filtered(
    result: DataFrame, docs: DataFrame, expected_ids: Iterable[int | None]
) -> None:
    """Assert that the result contains only unmodified input rows, with exactly the expected ids."""
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in rows) == Counter(expected_ids)
    assert to_multiset(rows) <= to_multiset(docs)


def brute_force_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest index in its connected component by checking all pairs."""
    labels = list(range(n_nodes))
    for a, b in combinations(range(n_nodes), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def random_mixed_char_texts(count: int) -> list[str]:
    """Generate short texts that mix letters, digits, symbols and many kinds of whitespace."""
    fragments = [*"   \n\n\t\r\x0b\x1c\x1f\x00\x7f\x85    　", *"aZé日7²'.,!😀©’"]
    fragments += ["'s", "'ll", "the", " of"]
    rng = random.Random(count)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(count)]
