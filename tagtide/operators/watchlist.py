"""Watchlists: the keywords and hashtags that analysts track."""

from collections.abc import Iterable
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lower

from tagtide.functions.literals import in_strings_sql, string_list_sql
from tagtide.operators.lookup import Lookup
from tagtide.operators.once import with_materialized_column

MAX_INLINE_TERMS = 500

# Maximum length of the keyword prefix used as the join key for large watchlists.
_ANCHOR_LENGTH = 3
_SHARDS = 256


class Watchlist:
    """Tracked terms. Keywords match as case-insensitive substrings; hashtags match exactly.

    Up to ``max_inline`` terms of each kind are inlined as literals in the query plan. Larger
    lists use a join.
    """

    def __init__(self, terms: DataFrame, max_inline: int = MAX_INLINE_TERMS):
        """``terms`` has the columns ``term`` and ``kind``, which is 'keyword' or 'hashtag'."""
        self._terms = terms.filter("term != ''")
        self._max_inline = max_inline

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        keywords: Iterable[str] = (),
        hashtags: Iterable[str] = (),
    ) -> Self:
        terms = [("keyword", term) for term in keywords] + [
            ("hashtag", term) for term in hashtags
        ]
        return cls(spark.createDataFrame(terms, "kind string, term string"))

    def keywords(self) -> DataFrame:
        """Return the distinct lowercased keywords in a ``keyword`` column."""
        return self._keyword_rows().distinct()

    def keep_hashtags(self, df: DataFrame) -> DataFrame:
        """Keep rows whose ``hashtag`` is on the watchlist."""
        hashtags = self._terms.filter("kind = 'hashtag'").selectExpr("term AS hashtag")
        inline_hashtags = self._inline(hashtags)
        if inline_hashtags is not None:
            return df.filter(in_strings_sql("hashtag", inline_hashtags))
        return Lookup(hashtags.distinct(), "hashtag").join(df, "semi")

    def for_each_keyword(self, df: DataFrame) -> DataFrame:
        """Cross join aggregated rows with each ``keyword``, so reports can include zero counts."""
        if self._inline_keywords is not None:
            array_sql = f"CAST(array({string_list_sql(self._inline_keywords)}) AS array<string>)"
            return df.selectExpr("*", f"explode({array_sql}) AS keyword")
        shards = self.keywords().selectExpr(
            "*", f"pmod(hash(keyword), {_SHARDS}) AS _shard"
        )
        replicated = df.selectExpr(
            "*", f"explode(sequence(0, {_SHARDS - 1})) AS _shard"
        )
        return replicated.join(shards, "_shard").drop("_shard")

    def find_keywords(self, posts: DataFrame) -> DataFrame:
        """Return one row per post and ``keyword`` that occurs anywhere in its text."""
        lowercased = with_materialized_column(posts, "_lowered", lower("text"))
        if self._inline_keywords is not None:
            candidates = self.for_each_keyword(lowercased)
        else:
            candidates = self._with_anchored_keywords(lowercased)
        return candidates.filter("contains(_lowered, keyword)").drop("_lowered")

    def _with_anchored_keywords(self, lowercased: DataFrame) -> DataFrame:
        """Equi-join posts to candidate keywords whose prefix occurs in the text."""
        by_prefix = self.keywords().groupBy(
            expr(f"left(keyword, {_ANCHOR_LENGTH}) AS _anchor")
        )
        prefixes = Lookup(
            by_prefix.agg(expr("collect_list(keyword) AS _keywords")), "_anchor"
        )
        ngrams_sql = ", ".join(
            f"regexp_extract_all(_lowered, '(?s)(?=(.{{{length}}}))')"
            for length in range(1, _ANCHOR_LENGTH + 1)
        )
        join_key_expr = f"explode(array_distinct(concat({ngrams_sql}))) AS _anchor"
        return prefixes.join(lowercased.selectExpr("*", join_key_expr)).selectExpr(
            "* EXCEPT (_anchor, _keywords)", "explode(_keywords) AS keyword"
        )

    def _keyword_rows(self) -> DataFrame:
        return self._terms.filter("kind = 'keyword'").selectExpr(
            "lower(term) AS keyword"
        )

    @cached_property
    def _inline_keywords(self) -> set[str] | None:
        return self._inline(self._keyword_rows())

    def _inline(self, terms: DataFrame) -> set[str] | None:
        rows = terms.take(self._max_inline + 1)
        return {row[0] for row in rows} if len(rows) <= self._max_inline else None
