"""Classify posts that discuss an event without using its hashtag."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    monotonically_increasing_id,
    sort_array,
    transform,
)

from tagtide.functions.sparse import argmax_per_row, run_starts, sum_sparse_weights
from tagtide.functions.text import hashtag_stem, is_repost
from tagtide.functions.times import HOUR
from tagtide.learning.terms import extract_terms
from tagtide.operators import tokens
from tagtide.operators.counts import count_by, sum_by
from tagtide.operators.list_lookup import (
    Matches,
    build_list_array,
    look_up_elements,
    get_parent_indices,
)
from tagtide.operators.lookup import Lookup
from tagtide.operators.posts import filter_valid_time, with_slot
from tagtide.operators.ranking import get_shuffle_partitions
from tagtide.operators.stop_list import StopList
from tagtide.storage.scratch import Workspace, materialize_to_parquet

# Thresholds for including a term in an event's vocabulary: the number of the event's posts that
# contain it, its lift over other tagged posts, and the log-likelihood ratio of that lift against
# chance.
_MIN_TERM_POSTS = 3
_MIN_LIFT = 3
_MIN_EVIDENCE = 8

# Approximate shard size when scoring each hour's posts.
_POSTS_PER_SHARD = 50_000


def attach_untagged_posts(
    posts: DataFrame,
    stop_list: StopList,
    min_posts: int = 10,
    min_probability: float = 0.5,
) -> DataFrame:
    """Assign each distinct post without a hashtag to its most likely event.

    An event is a hashtag, in any spelling and of any duration, with at least ``min_posts``
    differently worded posts. Its prior odds come from its share of the tagged posts in the post's
    hour, and are updated by Bernoulli naive Bayes over its vocabulary. Probabilities are normalized
    across events that match the same post. ``evidence`` lists the post's terms in the vocabulary.
    """
    distinct_posts = (
        filter_valid_time(posts.filter("text IS NOT NULL"))
        .select("id", "ts", "text")
        .distinct()
    )
    tokenized = extract_terms(
        tokens.extract_hashtags(with_slot(distinct_posts, HOUR), stop_list), stop_list
    )
    stemmed = tokenized.withColumns(
        {
            "post": monotonically_increasing_id(),
            "hashtags": array_distinct(transform("hashtags", hashtag_stem)),
            "terms": expr("filter(terms, term -> NOT startswith(term, '#'))"),
        }
    )
    with Workspace(posts.sparkSession) as workspace:
        features = workspace.store(stemmed)
        tagged = features.filter("size(hashtags) > 0")
        untagged = features.filter("size(hashtags) = 0")
        vocabulary = workspace.store(_vocabulary(tagged, min_posts, workspace))
        baseline_log_odds = _compute_baseline_log_odds(tagged, vocabulary)
        predictions = _find_most_likely_events(
            untagged, vocabulary, baseline_log_odds, workspace
        ).filter(f"probability >= {min_probability:f}")
        labeled_posts = predictions.withColumn("evidence", sort_array("evidence")).join(
            untagged, "post"
        )
        return materialize_to_parquet(
            labeled_posts.select("id", "ts", "text", "event", "probability", "evidence")
        )


def _find_most_likely_events(
    untagged: DataFrame,
    vocabulary: DataFrame,
    baseline_log_odds: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Return the top ``event``, with its ``probability`` and ``evidence``, for each ``post``.

    Only posts that share a term with an event active in the same hour are returned. The number of
    events per term grows with the feed, so post-event pairs are expanded only inside the task that
    scores the post's shard, and only the top event is emitted.
    """
    event_weights = expr("collect_list(struct(event, weight)) AS value")
    post_rows, match_terms = look_up_elements(
        untagged.select("post", "slot", "terms"),
        "post",
        "terms",
        vocabulary.groupBy(col("term").alias("key")).agg(event_weights),
        "12L * size(value) + octet_length(array_join(value.event, ''))",
        workspace,
    )

    def score_shard(shard: pa.Table, events: pa.Table) -> pa.Table:
        if not len(shard) or not len(events):
            return pa.table({})
        batch = pa.concat_batches(shard.to_batches())
        return _score_events(batch["post"], match_terms(batch), events.sort_by("event"))

    n_shards = expr(f"ceil(count(1) / {_POSTS_PER_SHARD}) AS n_shares")
    shard_counts = Lookup(untagged.groupBy("slot").agg(n_shards), "slot")
    sharded_posts, sharded_events = (
        shard_counts.join(df)
        .withColumn("share", expr(shard_expr))
        .repartition(get_shuffle_partitions(df), "slot", "share")
        for df, shard_expr in (
            (post_rows, "pmod(xxhash64(post), n_shares)"),
            (workspace.store(baseline_log_odds), "explode(sequence(0L, n_shares - 1))"),
        )
    )
    return (
        sharded_posts.groupBy("slot", "share")
        .cogroup(sharded_events.groupBy("slot", "share"))
        .applyInArrow(
            score_shard,
            "post long, event string, probability double, evidence array<string>",
        )
    )


def _score_events(posts: pa.Array, matches: Matches, events: pa.Table) -> pa.Table:
    """Return the most likely of an hour's ``events`` for each post. Ties go to the earlier row."""
    event_names, weights = matches.values.flatten().flatten()
    event_ids = (
        pc.index_in(event_names, events["event"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    is_active = event_ids >= 0
    term_ids = get_parent_indices(matches.values)[is_active]
    event_ids = event_ids[is_active]
    chunks = sum_sparse_weights(
        matches.rows,
        matches.places,
        term_ids,
        event_ids,
        [weights.to_numpy()[is_active]],
    )
    log_odds = events["log_odds"].to_numpy()
    best_event = np.full(len(posts), -1)
    max_score = np.zeros(len(posts))
    probability = np.zeros(len(posts))
    for rows, candidate_events, (weight_sums,) in chunks:
        scores = log_odds[candidate_events] + weight_sums
        best_indices = argmax_per_row(rows, scores)
        scored_rows = rows[best_indices]
        best_event[scored_rows], max_score[scored_rows] = candidate_events[
            best_indices
        ], np.maximum(scores[best_indices], 0)
        exp_scores = np.exp(scores - max_score[rows])
        normalizer = np.exp(-max_score[scored_rows]) + np.add.reduceat(
            exp_scores, run_starts(rows)
        )
        probability[scored_rows] = exp_scores[best_indices] / normalizer
    is_evidence = np.isin(
        matches.places * len(events) + best_event[matches.rows],
        term_ids * len(events) + event_ids,
    )
    evidence = build_list_array(
        matches.rows[is_evidence],
        matches.keys.take(matches.places[is_evidence]),
        len(posts),
    )
    result = pa.table({"post": posts, "probability": probability, "evidence": evidence})
    return result.filter(best_event >= 0).add_column(
        1, "event", events["event"].take(best_event[best_event >= 0])
    )


def _vocabulary(tagged: DataFrame, min_posts: int, workspace: Workspace) -> DataFrame:
    """Compute the log-odds contributions of each event's terms.

    ``if_absent`` applies when the term is absent, and its presence adds ``weight`` on top of that.
    Reposts are excluded and identical posts deduplicated, so a viral post cannot bias the model.
    """
    distinct_posts = (
        tagged.filter(~is_repost("text")).select("hashtags", "terms").distinct()
    )
    distinct_posts, metrics = workspace.store_measured(distinct_posts, n="count(1)")
    hashtag_uses = distinct_posts.selectExpr("terms", "explode(hashtags) AS event")
    event_counts = count_by(hashtag_uses, "event", name="n_event").filter(
        f"n_event >= {min_posts:d}"
    )
    event_posts = Lookup(event_counts, "event").join(hashtag_uses)
    term_counts = count_by(
        distinct_posts.selectExpr("explode(terms) AS term"), "term", name="n_term"
    )
    event_term_counts = count_by(
        event_posts.selectExpr("*", "explode(terms) AS term"),
        "event",
        "n_event",
        "term",
    )
    return (
        Lookup(term_counts.filter(f"n_term >= {_MIN_TERM_POSTS}"), "term")
        .join(event_term_counts.filter(f"n >= {_MIN_TERM_POSTS}"))
        .selectExpr(
            "*",
            "n / (n_event + 1) AS p",
            f"(n_term - n + 1) / ({metrics['n']:d} - n_event + 2) AS q",
        )
        .filter(
            f"p >= {_MIN_LIFT} * q AND n * (ln(p / q) - 1 + q / p) >= {_MIN_EVIDENCE}"
        )
        .selectExpr("*", "ln((1 - p) / (1 - q)) AS if_absent")
        .selectExpr("event", "term", "if_absent", "ln(p / q) - if_absent AS weight")
    )


def _compute_baseline_log_odds(tagged: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute ``log_odds`` per event and active hour for a post with none of the event's terms."""
    hourly_counts = Lookup(count_by(tagged, "slot", name="n_hour"), "slot")
    absence_weights = Lookup(
        sum_by(vocabulary, "event", of="if_absent", name="if_silent"), "event"
    )
    hashtag_uses = tagged.selectExpr("slot", "explode(hashtags) AS event")
    active_events = absence_weights.join(
        hourly_counts.join(count_by(hashtag_uses, "event", "slot"))
    )
    return active_events.selectExpr(
        "event", "slot", "ln(n / (n_hour - n + 1)) + if_silent AS log_odds"
    )
