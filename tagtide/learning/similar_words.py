"""Distributional word similarity: words are similar if they occur in similar contexts.

A word's vector holds its positive pointwise mutual information (PPMI) with every other term.
Vectors are stored as sparse tables and compared by joining on the context, so the model does not
have to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagtide.analyses.keywords import filter_by_watchlist
from tagtide.graphs.components import symmetrize_edges
from tagtide.learning.terms import TermAssociations, extract_terms
from tagtide.operators.counts import count_by, sum_by
from tagtide.operators.lookup import Lookup
from tagtide.operators.ranking import top_k_per
from tagtide.operators.stop_list import StopList
from tagtide.operators.watchlist import Watchlist
from tagtide.storage.scratch import checkpoint_reliably

# Smooth the expected count so that random co-occurrences of rare words do not get a high PMI.
_STRENGTH_SQL = "ln(n_posts / (expected + 1)) AS strength"


def similar_words(
    posts: DataFrame,
    stop: StopList,
    watchlist: Watchlist,
    k: int = 10,
    min_posts: int = 3,
) -> DataFrame:
    """Return the top ``k`` words and hashtags by cosine similarity for each watchlist keyword.

    Words containing the keyword are excluded, since a keyword search already matches them.
    """
    associations = TermAssociations(extract_terms(posts, stop), min_posts)
    pairs = checkpoint_reliably(
        associations.pairs().selectExpr("a", "b", _STRENGTH_SQL).filter("strength > 0")
    )
    word_vectors = symmetrize_edges(pairs).selectExpr(
        "node AS word", "neighbour AS context", "strength"
    )
    keyword_vectors = _build_keyword_vectors(
        filter_by_watchlist(posts, stop, watchlist), stop, associations
    )

    entries = expr(
        "collect_list(struct(keyword, strength AS keyword_strength)) AS keywords"
    )
    by_context = (
        _normalize_vectors(keyword_vectors, "keyword").groupBy("context").agg(entries)
    )
    similarities = (
        Lookup(by_context, "context")
        .join(_normalize_vectors(word_vectors, "word"))
        .selectExpr("word", "strength", "inline(keywords)")
        .filter("NOT contains(word, keyword)")
        .groupBy("keyword", "word")
        .agg(expr("sum(strength * keyword_strength) AS similarity"))
    )
    return top_k_per(similarities, ["keyword"], "word", k, by="similarity")


def _build_keyword_vectors(
    matches: DataFrame, stop: StopList, associations: TermAssociations
) -> DataFrame:
    """Build each keyword's context vector from the terms of all posts matching it in any form."""
    term_sets = extract_terms(matches.select("keyword", "text"), stop).select(
        "keyword", "terms"
    )
    contexts = term_sets.distinct().selectExpr("keyword", "explode(terms) AS context")
    counts = count_by(contexts, "keyword", "context", name="n_posts")
    with_exposure = checkpoint_reliably(
        associations.exposures.join(counts, item="context")
    )
    totals = Lookup(
        sum_by(with_exposure, "keyword", of="n_posts", name="total"), "keyword"
    )
    return (
        totals.join(with_exposure)
        .selectExpr(
            "*", f"total * exposure / {associations.total_exposure!r}D AS expected"
        )
        .selectExpr("keyword", "context", _STRENGTH_SQL)
        .filter("strength > 0")
    )


def _normalize_vectors(vectors: DataFrame, key: str) -> DataFrame:
    squared_norms = Lookup(
        sum_by(vectors, key, of="strength * strength", name="squares"), key
    )
    return squared_norms.join(vectors).withColumn(
        "strength", expr("strength / sqrt(squares)")
    )
