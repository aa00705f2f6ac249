"""Detect coordinated accounts that can fake a trend by posting identical texts at the same time.

Two accounts are *partners* if they posted the same text within a short time window, and *linked*
if they did so with two different texts.

A viral text produces a quadratic number of partner pairs, so those pairs are never materialized.
Instead, a sweep line counts the accounts that posted the text within each posting's window
(``crowd``). Each account's posting with the highest count is its *anchor*. Partners are enumerated
only for its other postings, then checked against the anchor. The result is exact because a link
requires a second text. The cost scales with the number of partners of non-anchor postings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagtide.functions.times import MINUTE
from tagtide.graphs.components import label_components, name_groups
from tagtide.operators.counts import sum_by
from tagtide.operators.posts import filter_valid_time
from tagtide.storage.scratch import Workspace, materialize_to_parquet


def find_coordinated_accounts(
    posts: DataFrame, max_gap_seconds: int = MINUTE
) -> DataFrame:
    """Return the partner count, shared text count and linked group of accounts with a partner."""
    with Workspace(posts.sparkSession) as workspace:
        postings = workspace.store(
            _get_shared_text_postings(posts, max_gap_seconds, workspace)
        )
        accounts = workspace.store(_select_anchor_postings(postings, workspace))
        pairs = workspace.store(
            _find_additional_partners(postings, accounts, max_gap_seconds)
        )

        additional_counts = pairs.groupBy("user_id").agg(
            expr("count_if(NOT at_anchor) AS n_further")
        )
        edges = pairs.filter("is_link").selectExpr("user_id AS a", "partner AS b")
        groups = name_groups(
            label_components(accounts.selectExpr("user_id AS node"), edges), "component"
        )
        return materialize_to_parquet(
            accounts.join(additional_counts, "user_id", "left")
            .selectExpr(
                "user_id",
                "anchor.crowd - 1 + nvl(n_further, 0) AS n_partners",
                "n_texts",
            )
            .join(groups.toDF("user_id", "group_id", "n_members"), "user_id")
        )


def _get_shared_text_postings(
    posts: DataFrame, max_gap_seconds: int, workspace: Workspace
) -> DataFrame:
    """Return distinct (``digest``, ``user_id``, ``second``) rows for texts shared across accounts.

    Each posting has a match interval from ``opens`` to ``closes``. It excludes the interval of the
    account's previous posting of that text, so no account is counted twice for the same second.
    """
    valid_posts = filter_valid_time(
        posts.filter(r"user_id IS NOT NULL AND text RLIKE r'[^\x00-\x20]'")
    )
    postings = valid_posts.selectExpr(
        "unhex(sha2(text, 256)) AS digest", "user_id", "unix_seconds(ts) AS second"
    )
    postings = workspace.store(postings.distinct())
    digests = postings.groupBy("digest").agg(
        expr("min(user_id) < max(user_id) AS is_shared")
    )
    prev_second_sql = "lag(second) OVER (PARTITION BY digest, user_id ORDER BY second)"
    return postings.join(
        workspace.store(digests.filter("is_shared")), "digest", "semi"
    ).selectExpr(
        "*",
        f"greatest(second - {max_gap_seconds:d}, {prev_second_sql} + {max_gap_seconds + 1:d}) AS opens",
        f"second + {max_gap_seconds:d} AS closes",
    )


def _select_anchor_postings(postings: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``n_texts`` and ``anchor`` per account with a partner; ``crowd`` counts it too."""
    deltas = postings.selectExpr(
        "digest", "stack(3, opens, 1, second, 0, closes + 1, -1) AS (second, n)"
    )
    overlap_counts = sum_by(deltas, "digest", "second").selectExpr(
        "digest", "second", "sum(n) OVER (PARTITION BY digest ORDER BY second) AS crowd"
    )
    return (
        postings.join(
            workspace.store(overlap_counts.filter("crowd > 1")), ["digest", "second"]
        )
        .groupBy("user_id")
        .agg(
            expr("count(DISTINCT digest) AS n_texts"),
            expr("max(struct(crowd, digest, second)) AS anchor"),
        )
    )


def _find_additional_partners(
    postings: DataFrame, accounts: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Return each ``partner`` from non-anchor postings, with ``at_anchor`` and ``is_link``."""
    slot_seconds = 2 * max_gap_seconds + 1
    intervals = postings.selectExpr(
        "digest",
        "user_id AS partner",
        "opens",
        "closes",
        f"explode(sequence(floor(opens / {slot_seconds}), floor(closes / {slot_seconds}))) AS slot",
    )
    pairs = (
        postings.join(accounts, "user_id")
        .filter("digest != anchor.digest OR second != anchor.second")
        .selectExpr(
            "user_id",
            "anchor",
            "digest",
            "second",
            f"floor(second / {slot_seconds}) AS slot",
        )
        .join(intervals, ["digest", "slot"])
        .filter("second BETWEEN opens AND closes AND partner != user_id")
        .groupBy("user_id", "anchor", "partner")
        .agg(expr("min(digest) AS one"), expr("max(digest) AS another"))
    )
    return (
        pairs.selectExpr(
            "*", "anchor.digest", f"floor(anchor.second / {slot_seconds}) AS slot"
        )
        .join(intervals, ["partner", "digest", "slot"], "left")
        .groupBy("user_id", "partner", "digest", "one", "another")
        .agg(expr("count_if(anchor.second BETWEEN opens AND closes) > 0 AS at_anchor"))
        .selectExpr(
            "user_id",
            "partner",
            "at_anchor",
            "one != another OR (at_anchor AND one != digest) AS is_link",
        )
    )
