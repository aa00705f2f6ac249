"""Detect benchmark contamination in training documents using only DataFrame functions.

An *n-gram* is ``ngram_size`` consecutive words of a benchmark item, or the whole of a shorter item.
The n-grams are broadcast as a hash set, which is probed at every position of every document. Hash
matches are verified by comparing the words themselves. Only hits are shuffled.

An item without words has no n-grams, and duplicate items count once. An item with a null id still
produces hits, but is omitted from the reported item ids.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    translate,
    when,
)

from tagtide.llm import corpus
from tagtide.operators.lookup import get_broadcast_budget
from tagtide.operators.once import with_materialized_column
from tagtide.storage.scratch import Workspace, materialize_to_parquet

NGRAM_SIZE = 13
# A document is contaminated if at least one in this many words is part of a matched n-gram.
WORDS_PER_HIT = 20

# Words are delimited by non-alphanumeric ASCII characters. These are listed individually because
# Java regexes test a character list in one step, but test ranges sequentially.
_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"
GAP_PATTERN = f"[{_SEPARATORS}]*"

CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT side, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'doc' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), windows AS (
    SELECT id, least(len(words), 13) AS size, unnest([
        array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))
    ]) AS phrase
    FROM worded WHERE side = 'item' AND len(words) > 0
), places AS (
    SELECT row_no, unnest(range(1, len(words) - size + 2)) AS place, unnest([
        array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
    ]) AS phrase
    FROM worded, (SELECT DISTINCT size FROM windows) WHERE side = 'doc'
), hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT row_no, id::VARCHAR AS item, unnest(range(place, place + size)) AS word
          FROM places JOIN windows USING (phrase))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(list_count(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (row_no) WHERE side = 'doc'
"""


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words``, ``items`` and ``contaminated`` for each row.

    ``benchmark`` has ``item_id`` and ``text``. ``hit_words`` holds zero-based word positions, and
    ``items`` the matched item ids as sorted strings. Null or empty text has no words and is not
    contaminated. Duplicate rows get the same result, and other columns are ignored.
    """
    word_counts = corpus.with_doc_key(docs).select(
        "doc_id",
        *corpus.KEY_COLUMNS,
        regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words"),
    )
    return word_counts.join(
        _find_benchmark_hits(docs, benchmark, ngram_size).drop("n_words"),
        corpus.KEY_COLUMNS,
        "left",
    ).select(
        "doc_id",
        "n_words",
        coalesce("hit_words", array()).alias("hit_words"),
        coalesce("items", array()).alias("items"),
        _is_contaminated(words_per_hit).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags and return the rest unchanged."""
    contaminated = _find_benchmark_hits(docs, benchmark, ngram_size).filter(
        _is_contaminated(words_per_hit)
    )
    return corpus.restore_input_rows(
        corpus.with_doc_key(docs).join(contaminated, corpus.KEY_COLUMNS, "anti")
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``, keeping all rows."""
    docs_with_hits = corpus.with_doc_key(docs).join(
        _find_benchmark_hits(docs, benchmark, ngram_size), corpus.KEY_COLUMNS, "left"
    )
    segments = regexp_extract_all("text", lit(WORD_PATTERN + GAP_PATTERN), 0)
    docs_with_hits = with_materialized_column(
        docs_with_hits, "pieces", when(isnotnull("hit_words"), segments)
    )
    unmatched_segments = expr(
        "transform(array_except(sequence(0, n_words - 1), hit_words), i -> pieces[i])"
    )
    cleaned_text = concat(
        regexp_extract("text", GAP_PATTERN, 0), array_join(unmatched_segments, "")
    )
    return corpus.restore_input_rows(
        docs_with_hits, when(isnull("hit_words"), col("text")).otherwise(cleaned_text)
    )


def _is_contaminated(words_per_hit: int) -> Column:
    n_hit_words = size("hit_words").cast("long")
    return isnotnull("hit_words") & (n_hit_words * words_per_hit >= col("n_words"))


def _with_words(df: DataFrame) -> DataFrame:
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return with_materialized_column(
        df, "words", regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0)
    )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string").alias("item"),
        corpus.sanitized_text().alias("text"),
    )
    starts_expr = f"sequence(1, greatest(size(words) - {ngram_size} + 1, 1))"
    return (
        _with_words(items)
        .filter("size(words) > 0")
        .selectExpr("item", "words", f"explode({starts_expr}) AS start")
        .selectExpr("item", f"slice(words, start, {ngram_size}) AS phrase")
        .distinct()
        .selectExpr("*", "size(phrase) AS span", "xxhash64(phrase) AS phrase_hash")
    )


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int
) -> DataFrame:
    """Return the key, ``n_words``, ``hit_words`` and ``items`` of each document with a hit.

    A benchmark that exceeds the broadcast budget is sharded by hash, with one corpus scan per shard.
    """
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        ngrams = workspace.store(_build_benchmark_ngrams(benchmark, ngram_size))
        row_bytes_expr = "96L + 16 * span + octet_length(concat_ws('', item, phrase))"
        estimated_bytes = ngrams.selectExpr(f"nvl(sum({row_bytes_expr}), 1)").first()[0]
        n_shards = math.ceil(estimated_bytes / get_broadcast_budget(spark))
        shard_hits = [
            workspace.store(
                _find_ngram_occurrences(
                    docs, ngrams.filter(pmod("phrase_hash", n_shards) == shard)
                )
            )
            for shard in range(n_shards)
        ]
        return materialize_to_parquet(
            reduce(DataFrame.union, shard_hits)
            .selectExpr("*", "explode(sequence(start, start + span - 1)) AS word")
            .groupBy(*corpus.KEY_COLUMNS, "n_words")
            .agg(
                sort_array(collect_set("word")).alias("hit_words"),
                sort_array(collect_set("item")).alias("items"),
            )
        )


def _find_ngram_occurrences(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Find n-gram occurrences, joining on the first word to limit which lengths are hashed."""
    first_words = ngrams.selectExpr("xxhash64(phrase[0]) AS opening", "span").distinct()
    candidate_expr = "slice(words, start + 1, span)"
    return (
        _with_words(corpus.with_doc_key(docs))
        .selectExpr(*corpus.KEY_COLUMNS, "words", "posexplode(words) AS (start, word)")
        .join(broadcast(first_words), expr("xxhash64(word) = opening"))
        .join(
            broadcast(ngrams.drop("span")),
            # Verify with array_contains: a plain equality would become part of the hash join key.
            expr(f"xxhash64({candidate_expr}) = phrase_hash")
            & expr(f"array_contains(array(phrase), {candidate_expr})"),
        )
        .selectExpr(
            *corpus.KEY_COLUMNS,
            "size(words) AS n_words",
            "start",
            "size(phrase) AS span",
            "item",
        )
    )
