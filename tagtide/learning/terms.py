"""Term extraction and co-occurrence statistics for the semantic models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from tagtide.operators import baskets
from tagtide.operators.lookup import Lookup
from tagtide.operators.once import block_filter_pushdown
from tagtide.operators.stop_list import StopList

# Links, mentions and HTML entities.
_MARKUP_PATTERN = r"https?://\S*|@\w+|&\w+;"
# Two or more letters or digits, with an optional leading '#' and inner apostrophes or hyphens.
_TERM_PATTERN = r"#?[\p{L}\p{N}][\p{L}\p{M}\p{N}_'-]*[\p{L}\p{M}\p{N}]"


def extract_terms(posts: DataFrame, stop: StopList) -> DataFrame:
    """Add ``terms``: a post's distinct lower-cased words and hashtags, without punctuation."""
    clean_text = regexp_replace(lower("text"), _MARKUP_PATTERN, " ")
    terms = array_distinct(regexp_extract_all(clean_text, lit(_TERM_PATTERN), 0))
    posts_with_terms = stop.drop_elements(posts.withColumn("terms", terms), "terms")
    return block_filter_pushdown(posts_with_terms, "terms")


class TermAssociations:
    """Observed and expected co-occurrence counts for pairs of terms.

    All terms in a post are paired, regardless of its length. Posts are deduplicated by term set so
    that reposts and bots do not create spurious associations. Expected counts are based on each
    term's ``exposure``, its total number of co-occurrences across all posts.
    """

    def __init__(self, posts_with_terms: DataFrame, min_posts: int):
        term_sets = baskets.build_distinct_baskets(posts_with_terms, "terms")
        self._sets = term_sets.filter("size(items) > 1").withColumn("weight", lit(1))
        self._min_posts = min_posts
        sized_sets = self._sets.selectExpr("*", "size(items) - 1D AS partners")
        self.total_exposure = (
            sized_sets.selectExpr("sum(size(items) * partners)").first()[0] or 1.0
        )
        per_term = baskets.explode_baskets(sized_sets).groupBy("item")
        exposures = per_term.agg(
            expr("sum(partners) AS exposure"), expr("count(1) AS n")
        )
        self.exposures = Lookup(
            exposures.filter(f"n >= {min_posts:d}").drop("n"), "item"
        )

    def pairs(self) -> DataFrame:
        """Return pairs ``a`` < ``b`` with ``n_posts`` and the count ``expected`` if independent."""
        frequent_pairs = baskets.find_frequent_pairs(self._sets, self._min_posts)
        with_a = self.exposures.join(frequent_pairs, item="a", exposure="of_a")
        with_both = self.exposures.join(with_a, item="b", exposure="of_b")
        expected_sql = f"of_a * of_b / {self.total_exposure!r}D AS expected"
        return with_both.selectExpr("a", "b", "n_posts", expected_sql)
