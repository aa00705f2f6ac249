"""Filtering of stop words, which are too common to indicate a trend."""

from collections.abc import Iterable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from tagtide.functions.literals import in_strings_sql
from tagtide.functions.text import stop_key_sql
from tagtide.operators.lookup import Lookup

MAX_INLINE_ENTRIES = 5_000


class StopList:
    """A stop word list. Tokens and entries are lowercased and trimmed before comparison.

    Lists of up to ``max_inline`` entries are inlined in the query plan as a hash set to avoid a
    join. Longer lists use a lookup join.
    """

    def __init__(self, entries: DataFrame, max_inline: int = MAX_INLINE_ENTRIES):
        """Build the list from the ``entry`` column of ``entries``, which has one row per line."""
        keys = entries.filter("entry IS NOT NULL").selectExpr(
            f"{stop_key_sql('entry')} AS _key"
        )
        first_rows = keys.take(max_inline + 1)
        self._inline = (
            {row[0] for row in first_rows} if len(first_rows) <= max_inline else None
        )
        if self._inline is None:
            self._lookup = Lookup(
                keys.distinct().selectExpr("_key", "true AS _listed"), "_key"
            )

    @classmethod
    def of(cls, spark: SparkSession, words: Iterable[str]) -> Self:
        return cls(spark.createDataFrame([(word,) for word in words], "entry string"))

    def flag(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add the boolean column ``flag_col``, true where ``column`` is a stop word."""
        key = stop_key_sql(column)
        if self._inline is not None:
            return df.selectExpr(
                "*", f"{in_strings_sql(key, self._inline)} AS {flag_col}"
            )
        joined = self._lookup.join(df.selectExpr("*", f"{key} AS _key"), "left")
        return joined.selectExpr(
            "* EXCEPT (_key, _listed)", f"_listed IS NOT NULL AS {flag_col}"
        )

    def drop_rows(self, df: DataFrame, column: str) -> DataFrame:
        """Drop rows where ``column`` is a stop word."""
        if self._inline is not None:
            return df.filter(
                f"NOT {in_strings_sql(stop_key_sql(column), self._inline)}"
            )
        return self.flag(df, column, "_stopped").filter("NOT _stopped").drop("_stopped")

    def drop_elements(self, df: DataFrame, column: str) -> DataFrame:
        """Remove stop words from the array in ``column``, preserving token order."""
        return self._rewrite(df, column, "filter({array}, piece -> NOT {listed})")

    def blank_elements(self, df: DataFrame, column: str) -> DataFrame:
        """Replace stop words in the array in ``column`` with nulls, preserving token positions."""
        return self._rewrite(
            df, column, "transform({array}, piece -> IF({listed}, NULL, piece))"
        )

    def _rewrite(self, df: DataFrame, column: str, template: str) -> DataFrame:
        if self._inline is not None:
            is_stop_word = in_strings_sql(stop_key_sql("piece"), self._inline)
            return df.withColumn(
                column, expr(template.format(array=column, listed=is_stop_word))
            )
        tokens = df.select(column).distinct().withColumn("_piece", explode(column))
        stop_words = self.flag(tokens, "_piece", "_stopped").filter("_stopped")
        stop_words_by_array = stop_words.groupBy(column).agg(
            expr("collect_set(_piece) AS _stopped")
        )
        is_stop_word = "coalesce(array_contains(_stopped, piece), false)"
        return (
            Lookup(stop_words_by_array, column)
            .join(df, "left")
            .withColumn(
                column, expr(template.format(array=column, listed=is_stop_word))
            )
            .select(*df.columns)
        )
