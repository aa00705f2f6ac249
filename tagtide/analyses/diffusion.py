"""Content diffusion analyses: repost rankings and hashtag adoption cascades."""

import math
from collections.abc import Iterator
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr, isnotnull, lower

from tagtide.functions import text
from tagtide.functions.sparse import iter_span_chunks
from tagtide.graphs.forests import find_roots
from tagtide.operators import tokens
from tagtide.operators.posts import filter_valid_time
from tagtide.operators.ranking import number_rows, get_shuffle_partitions, top_k_per
from tagtide.operators.stop_list import StopList
from tagtide.storage.scratch import Workspace

# The feed truncates longer reposts to this many characters, including a trailing ellipsis.
REPOST_LENGTH = 140

# Approximate maximum rows per tile when joining mentions to adoptions.
_TILE_ROWS = 2_000_000
_MIN_SHARDS = 3


def most_reposted(posts: DataFrame) -> DataFrame:
    """Rank reposted originals by their number of distinct reposts.

    Reposts do not reference their original, so each original is formatted as the feed would repost
    it, and the hash of that text is the join key. If originals share a key, the smallest id gets
    the reposts. Both sides are aggregated to one row per key first, so viral posts cause no skew.
    """
    valid_posts = posts.where("id IS NOT NULL AND text IS NOT NULL")
    reposts = (
        valid_posts.where(text.is_repost("text"))
        .groupBy(expr("unhex(sha2(text, 256)) AS quote"))
        .agg(
            expr("count(DISTINCT id) AS n_reposts"),
            expr("count(DISTINCT user_id) AS n_authors"),
        )
    )
    truncated_sql = f"IF(length(whole) > {REPOST_LENGTH}, left(whole, {REPOST_LENGTH - 1}) || '…', whole)"
    originals = (
        valid_posts.where(~text.is_repost("text") & isnotnull("screen_name"))
        .selectExpr("*", "concat('RT @', screen_name, ': ', text) AS whole")
        .groupBy(expr(f"unhex(sha2({truncated_sql}, 256)) AS quote"))
        .agg(expr("min(struct(id, screen_name, text)) AS original"))
    )
    repost_counts = originals.join(reposts, "quote").select(
        "original.*", "n_reposts", "n_authors"
    )
    return number_rows(
        repost_counts, [desc("n_reposts"), *map(asc, ("id", "screen_name", "text"))]
    )


def hashtag_cascades(posts: DataFrame, stop: StopList) -> DataFrame:
    """Infer the likely source and cascade root of each account's hashtag adoptions.

    The ``parent`` is the most recent earlier adopter that the account had mentioned by the time it
    adopted the hashtag. ``root`` and ``depth`` are found by following the chain of parents.
    """
    valid_posts = filter_valid_time(posts.where("screen_name != ''")).withColumn(
        "node", lower("screen_name")
    )
    with Workspace(posts.sparkSession) as workspace:
        occurrences = tokens.hashtag_occurrences(valid_posts, stop)
        adoptions = workspace.store(
            occurrences.groupBy("hashtag", "node").agg(expr("min(ts) AS first_ts"))
        )
        mentions = workspace.store(
            tokens.filter_mentions(
                tokens.piece_occurrences(valid_posts.where("contains(text, '@')"))
            )
            .groupBy("node", text.mentioned_handle("token").alias("parent"))
            .agg(expr("min(ts) AS since"))
        )
        sources = _find_latest_sources(mentions, adoptions)
        parents = top_k_per(sources, ["hashtag", "node"], "parent", 1, by="parent_ts")
        edges = adoptions.join(
            parents.select("hashtag", "node", "parent"), ["hashtag", "node"], "left"
        )
        return find_roots(edges, "hashtag").withColumnRenamed("node", "handle")


def _find_latest_sources(mentions: DataFrame, adoptions: DataFrame) -> DataFrame:
    """Return the latest eligible ``parent`` per ``hashtag`` and ``node`` in each account shard.

    The product of mentions and hashtags grows much faster than the feed, so it is never
    materialized. Accounts and hashtags are hash-partitioned into shards instead. A tile combines
    one shard each of mentioning accounts, mentioned accounts and hashtags, which also mitigates
    skew from highly active accounts and popular hashtags.
    """
    n_rows = mentions.count() + 2 * adoptions.count()
    n_shards = max(_MIN_SHARDS, math.ceil(math.sqrt(n_rows / _TILE_ROWS)))
    # Each row has two of the three keys and is replicated to every shard of the missing key.
    edges = (
        mentions.selectExpr(
            "string(NULL) AS hashtag", "node", "parent", "unix_micros(since) AS at"
        )
        .union(adoptions.selectExpr("hashtag", "node", "NULL", "unix_micros(first_ts)"))
        .union(adoptions.selectExpr("hashtag", "NULL", "node", "unix_micros(first_ts)"))
    )
    tile_id_sql = " + ".join(
        f"{n_shards**axis} * IF({name} IS NULL, share, pmod(xxhash64({name}), {n_shards}))"
        for axis, name in enumerate(["hashtag", "node", "parent"])
    )
    return (
        edges.selectExpr("*", f"explode(sequence(0, {n_shards - 1})) AS share")
        .selectExpr("* EXCEPT (share)", f"int({tile_id_sql}) AS tile")
        .repartitionById(min(n_shards**3, 4 * get_shuffle_partitions(edges)), "tile")
        .groupBy("tile")
        .applyInArrow(
            _find_sources_in_tile,
            "hashtag string, node string, parent string, parent_ts long",
        )
    )


def _find_sources_in_tile(tile: pa.Table) -> pa.Table:
    """Return the latest source of each adoption within a tile, breaking ties by code point order.

    For each mention, the hashtags of the account with fewer are looked up in the other's index.
    This avoids a Cartesian product for automated accounts with many hashtags and many mentions.
    """
    tile = tile.sort_by([("at", "descending"), ("parent", "ascending")])
    hashtag, node, parent = (
        pc.index_in(tile[name], tile[name].drop_null().unique())
        .fill_null(-1)
        .to_numpy()
        for name in ("hashtag", "node", "parent")
    )
    ts = tile["at"].to_numpy()
    mentions = np.flatnonzero(hashtag < 0)
    adopter_index = _AdoptionIndex(node, hashtag)
    source_index = _AdoptionIndex(parent, hashtag)
    adopter_is_smaller = (
        adopter_index.sizes[node[mentions]] <= source_index.sizes[parent[mentions]]
    )
    best_source_rows = np.full(len(tile), len(tile))

    def update_best_sources(
        mention_rows: np.ndarray, adopter_rows: np.ndarray, source_rows: np.ndarray
    ) -> None:
        is_eligible = (ts[source_rows] < ts[adopter_rows]) & (
            ts[mention_rows] <= ts[adopter_rows]
        )
        np.minimum.at(
            best_source_rows, adopter_rows[is_eligible], source_rows[is_eligible]
        )

    for mention_rows, adopter_rows, source_rows in adopter_index.shared_with(
        source_index, mentions[adopter_is_smaller]
    ):
        update_best_sources(mention_rows, adopter_rows, source_rows)
    for mention_rows, source_rows, adopter_rows in source_index.shared_with(
        adopter_index, mentions[~adopter_is_smaller]
    ):
        update_best_sources(mention_rows, adopter_rows, source_rows)
    matched_rows = np.flatnonzero(best_source_rows < len(tile))
    adopters = tile.select(["hashtag", "node"]).take(matched_rows)
    sources = tile.take(best_source_rows[matched_rows])
    with_parent = adopters.append_column("parent", sources["parent"])
    return with_parent.append_column("parent_ts", sources["at"])


class _AdoptionIndex:
    """Index of tile rows with both an account and a hashtag (integer-encoded, -1 for null)."""

    def __init__(self, account: np.ndarray, hashtag: np.ndarray):
        self._account = account.astype(np.int64)
        self._hashtag = hashtag
        rows = np.flatnonzero((account >= 0) & (hashtag >= 0))
        self._rows = rows[np.argsort(self._key(rows, rows))]
        self._keys = pd.Index(self._key(self._rows, self._rows))
        self.sizes = np.bincount(account[rows], minlength=account.max() + 1)

    def _key(self, account_rows: np.ndarray, hashtag_rows: np.ndarray) -> np.ndarray:
        return (
            self._account[account_rows] * len(self._hashtag)
            + self._hashtag[hashtag_rows]
        )

    def shared_with(
        self, other: Self, mentions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (mention, own adoption, other adoption) row indices for shared hashtags."""
        accounts = self._account[mentions]
        starts = (np.cumsum(self.sizes) - self.sizes)[accounts]
        sizes = self.sizes[accounts]
        for chunk, positions in iter_span_chunks(mentions, starts, sizes):
            mention_rows = np.repeat(mentions[chunk], sizes[chunk])
            own_rows = self._rows[positions]
            other_positions = other._keys.get_indexer(
                other._key(mention_rows, own_rows)
            )
            is_shared = other_positions >= 0
            yield mention_rows[is_shared], own_rows[is_shared], other._rows[
                other_positions[is_shared]
            ]
