"""Topic discovery by community detection on the term co-occurrence graph.

Posts are too short for models that estimate a mixture of topics per document. Corpus-wide
co-occurrence avoids that problem and does not require the number of topics in advance.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagtide.graphs.communities import find_communities
from tagtide.graphs.components import symmetrize_edges
from tagtide.learning.terms import TermAssociations, extract_terms
from tagtide.operators.counts import count_by, sum_by
from tagtide.operators.lookup import Lookup
from tagtide.operators.ranking import top_k_per
from tagtide.operators.stop_list import StopList
from tagtide.storage.scratch import checkpoint_reliably

# Two terms share an edge if both their lift (observed / expected co-occurrences) and their
# log-likelihood ratio against independence reach these thresholds.
_MIN_LIFT = 4
_MIN_EVIDENCE = 10


def topic_vocabulary(posts_with_terms: DataFrame, min_posts: int = 3) -> DataFrame:
    """Return each linked term (``item``), its ``community`` and weighted degree (``strength``)."""
    llr_sql = "n_posts * ln(n_posts / expected) - n_posts + expected"
    edges = checkpoint_reliably(
        TermAssociations(posts_with_terms, min_posts)
        .pairs()
        .filter(f"n_posts >= {_MIN_LIFT} * expected AND {llr_sql} >= {_MIN_EVIDENCE}")
        .selectExpr("a", "b", "n_posts AS weight")
    )
    strengths = sum_by(symmetrize_edges(edges), "node", of="weight", name="strength")
    return (
        find_communities(edges)
        .join(strengths, "node")
        .withColumnRenamed("node", "item")
    )


def discover_topics(
    posts: DataFrame, stop: StopList, n_words: int = 10, min_words: int = 4
) -> DataFrame:
    """Return each topic's top words, with its post count and share of texts per batch.

    A topic is a community of at least ``min_words`` terms, named after its strongest term. Each
    post is assigned to the topic with the highest total weight among its terms. Posts with no topic
    terms are left unassigned.
    """
    tokenized = extract_terms(posts.filter("text IS NOT NULL"), stop)
    texts = checkpoint_reliably(
        tokenized.selectExpr("batch", "terms", "monotonically_increasing_id() AS id")
    )
    vocabulary = checkpoint_reliably(topic_vocabulary(texts))
    topics = Lookup(
        top_k_per(
            vocabulary, ["community"], "item", max(n_words, min_words), by="strength"
        )
        .groupBy("community")
        .agg(expr("sort_array(collect_list(struct(rank, item))).item AS words"))
        .filter(f"size(words) >= {min_words:d}"),
        "community",
    )
    post_terms = texts.selectExpr("batch", "id", "explode(terms) AS item")
    topic_terms = Lookup(topics.join(vocabulary, "semi"), "item").join(post_terms)
    topic_scores = sum_by(topic_terms, "batch", "id", "community", of="ln(strength)")
    assignments = top_k_per(topic_scores, ["id"], "community", 1)
    counts = count_by(assignments, "community", "batch", name="n_posts")
    batch_sizes = Lookup(count_by(texts, "batch", name="n_texts"), "batch")
    return batch_sizes.join(topics.join(counts)).selectExpr(
        "words[0] AS topic",
        f"slice(words, 1, {n_words:d}) AS top_words",
        "batch",
        "n_posts",
        "n_posts / n_texts AS share",
    )
