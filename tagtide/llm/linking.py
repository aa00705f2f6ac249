"""Cluster similar items from locality-sensitive hashing (LSH) buckets without enumerating pairs.

Two items are linked if they share a bucket and pass an exact comparison. The result is exactly the
connected components of those links, computed in two phases:

1. Each item is compared with the pivot of each of its buckets. This takes linear time and already
   connects large clusters of near-duplicates.
2. In buckets that still contain multiple components, items outside the largest component are
   compared with the rest. Large buckets are split into tiles of bounded size, each an independent
   unit of work. A tile skips pairs that are already connected and returns a spanning forest.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations_with_replacement, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct
from pyspark.sql.pandas.types import to_arrow_type

from tagtide.graphs.components import label_components
from tagtide.llm.arrays import (
    from_lists,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from tagtide.llm.batches import coalesce_batches
from tagtide.storage.scratch import Workspace

# Given item payloads, returns a vectorised predicate for which items are similar to a given item.
Comparer = Callable[[list[bytes]], Callable[[int | np.ndarray, np.ndarray], np.ndarray]]
# Given a tile, returns a vectorised predicate for which of its rows to compare with a given row.
PairFilter = Callable[
    [pa.RecordBatch], Callable[[int | np.ndarray, np.ndarray], np.ndarray]
]

# Target size of each of a tile's two sides. An item counts as its payload size plus _ITEM_BYTES.
SIDE_BYTES = 1 << 20
_ITEM_BYTES = 4096
# Items are replicated once per paired side, so bulk mode enlarges sides to keep their number low.
_FEW_SIDES = 4
_MAX_STRETCH = 16
# Number of rows per side for which a task enumerates pairs at a time.
_PIECE_ROWS = 256
# Adjacent small tiles are batched up to about this many rows when enumerating pairs.
_FEW_ROWS = 64
# Vote weight of an item whose home is a larger bucket, versus 1 if its home is the bucket itself.
_PULL = 8

# Buffered tiles are compared in bulk once their candidate pairs and payloads reach this many bytes.
_BULK_BYTES = 1 << 23
# Row ranks at which each comparison round ends. Later rounds skip pairs that are already connected.
_TURNS = (1, 8, 64)


class _OpenTile(NamedTuple):
    components: list
    payloads: list[bytes]
    pairs: np.ndarray
    ranks: np.ndarray


def link_similar(
    items: DataFrame,
    comparer: Comparer,
    work: Workspace,
    by_table: bool = True,
    in_bulk: bool = False,
) -> DataFrame:
    """Cluster similar items and return the ``node`` and ``component`` of each.

    ``items`` is a materialised table with a unique ``node``, its ``buckets`` (one id per LSH table)
    and a binary ``payload``. If ``by_table`` is false, an item may list any distinct buckets in any
    order. Near-duplicates share many buckets, so heavily overlapping buckets are then merged, and
    each pair is compared once per merged group.

    If ``in_bulk`` is true, the comparer's predicate takes two aligned arrays of row indices and
    receives the pairs of many pivots or tiles at once.

    If ``by_table`` is false, items may also supply ``pivots``, a list of distinct nodes to compare
    with first. This skips pivot selection, and all pairs in a bucket then remain candidates.
    """
    weight_sql = f"octet_length(payload) + {_ITEM_BYTES}L AS weight"
    has_pivots = not by_table and "pivots" in items.columns
    if has_pivots:
        pairs = items.selectExpr(
            "node AS a", "payload AS payload_a", "explode(pivots) AS b"
        )
    else:
        non_pivots = _get_non_pivot_members(
            items.selectExpr("node", "explode(buckets) AS bucket", weight_sql), work
        )
        if by_table:
            non_pivots = work.store(non_pivots)
        pairs = non_pivots.selectExpr("node AS a", "pivot AS b").distinct()
        pairs = pairs.join(items.selectExpr("node AS a", "payload AS payload_a"), "a")

    edges = work.store(_verify_pivot_edges(pairs, items, comparer, in_bulk))
    components = work.store(label_components(items.select("node"), edges))

    if by_table:
        candidates = non_pivots.where("n > 2").join(components, "node")
        pair_filter = _make_first_shared_bucket_filter
    else:
        bucketed = items.where("size(buckets) > 0").selectExpr(
            "node", "buckets", weight_sql
        )
        candidates = _merge_unresolved_buckets(
            work.store(bucketed.join(components, "node")), has_pivots, work
        )
        pair_filter = _shared_bucket_predicate
        items = items.select("node", "payload")
    sides = _assign_sides(work.store(candidates), _MAX_STRETCH if in_bulk else 1, work)
    edges = work.store(
        _tile_edges(
            _replicate_to_tiles(sides.join(items, "node")),
            comparer,
            pair_filter,
            in_bulk,
        )
    )
    if edges.isEmpty():
        return components
    merged = label_components(
        components.selectExpr("node AS item", "component AS node"), edges
    )
    return work.store(merged.selectExpr("item AS node", "component"))


def _get_non_pivot_members(members: DataFrame, work: Workspace) -> DataFrame:
    """Return non-pivot members with their bucket's ``pivot`` (smallest node) and size ``n``."""
    pivots = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    return members.join(work.store(pivots.where("n > 1")), "bucket").where(
        "node != pivot"
    )


def _verify_pivot_edges(
    pairs: DataFrame, items: DataFrame, comparer: Comparer, in_bulk: bool
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot_idx = np.array([1])
        for batch in batches:
            payloads = zip(batch["payload_a"], batch["payload_b"])
            is_similar = [
                comparer([a.as_py(), b.as_py()])(0, pivot_idx)[0] for a, b in payloads
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    def verify_in_bulk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            rows = np.arange(len(batch))
            is_similar = comparer(
                _listed(batch["payload_a"]) + _listed(batch["payload_b"])
            )
            yield batch.select(["a", "b"]).filter(
                pa.array(is_similar(rows, rows + len(batch)))
            )

    payload_pairs = pairs.join(
        items.selectExpr("node AS b", "payload AS payload_b"), "b"
    )
    return payload_pairs.mapInArrow(
        verify_in_bulk if in_bulk else verify, pairs.select("a", "b").schema
    )


def _merge_unresolved_buckets(
    items: DataFrame, include_pivots: bool, work: Workspace
) -> DataFrame:
    """Merge overlapping multi-component buckets, listing ``buckets`` per item and merged group.

    An item's ``home`` is its largest multi-component bucket. Each bucket is assigned to a home by a
    weighted vote of its items, and that home becomes the output ``bucket``. An item is therefore
    shuffled once for many overlapping buckets, while buckets with little overlap stay separate.
    Unless ``include_pivots`` is set, each bucket's smallest node is excluded, since it has already
    been compared as the pivot.
    """
    item_cols = ["node", "component", "weight"]
    explode_sql = "explode(buckets) AS bucket"
    bucket_list = expr("collect_list(bucket) AS buckets")
    members = items.selectExpr(*item_cols, explode_sql)
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(
            expr("min(node) AS pivot"),
            expr("count(1) AS n"),
            expr("min(component) != max(component) AS is_divided"),
        )
        .where("is_divided" if include_pivots else "n > 2 AND is_divided")
    )
    candidates = work.store(
        members.join(work.store(unresolved_buckets), "bucket")
        .where("true" if include_pivots else "node != pivot")
        .groupBy(item_cols)
        .agg(bucket_list, expr("max(struct(n, bucket)).bucket AS home"))
    ).selectExpr(*item_cols, "home", explode_sql)
    merge_targets = (
        candidates.groupBy("bucket", "home")
        .agg(expr(f"sum(if(home = bucket, 1, {_PULL})) AS votes"))
        .groupBy("bucket")
        .agg(expr("max(struct(votes, home)).home AS home"))
    )
    merged = (
        candidates.drop("home")
        .join(work.store(merge_targets), "bucket")
        .groupBy(*item_cols, "home")
    )
    return merged.agg(bucket_list).withColumnRenamed("home", "bucket")


def _assign_sides(candidates: DataFrame, max_scale: int, work: Workspace) -> DataFrame:
    """Assign each candidate in a multi-component bucket to a side and count its paired sides.

    Sides below ``n_minor`` hold the items outside the largest component; a tile pairs one of those
    sides with itself or any later side. A bucket that fits in one side is a single tile. Once there
    are ``_FEW_SIDES`` minor or major sides, they grow up to ``max_scale`` times their target size
    before more are added.
    """

    def n_sides_sql(weight_sql: str) -> str:
        capped_sql = f"least(ceil({weight_sql} / {SIDE_BYTES}), {_FEW_SIDES})"
        return f"greatest({capped_sql}, ceil({weight_sql} / {max_scale * SIDE_BYTES}))"

    buckets = (
        candidates.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.sum("weight").alias("total"),
            F.max(struct("weight", "component")).alias("major"),
        )
        .where("major.weight < total")
        .selectExpr(
            "bucket",
            "major.component AS major",
            f"{n_sides_sql('(total - major.weight)')} AS n_minor",
            f"if(total > {SIDE_BYTES}, {n_sides_sql('major.weight')}, 0) AS n_major",
        )
    )
    side_sql = """if(component = major AND n_major > 0,
                 n_minor + pmod(xxhash64(node), n_major), pmod(xxhash64(node), n_minor))"""
    output_cols = [
        name for name in candidates.columns if name not in ("weight", "pivot", "n")
    ]
    return (
        candidates.join(work.store(buckets), "bucket")
        .selectExpr("*", f"{side_sql} AS side")
        .selectExpr(
            *output_cols, "side", "n_minor + if(side < n_minor, n_major, 0) AS n_facing"
        )
    )


def _replicate_to_tiles(sides: DataFrame) -> DataFrame:
    """Replicate each row once per tile it belongs to."""
    return sides.selectExpr(
        "* EXCEPT (n_facing)", "explode(sequence(0, n_facing - 1)) AS facing"
    ).selectExpr(
        "*", "shiftleft(least(side, facing), 32) + greatest(side, facing) AS tile"
    )


def _tile_edges(
    seats: DataFrame, comparer: Comparer, meeting: PairFilter, in_bulk: bool
) -> DataFrame:
    """Compare candidate pairs within each tile and return edges between components."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_tiles(batches):
            if edges := list(_spanning_edges(tile, comparer, meeting)):
                a, b = np.array(edges).T
                yield pa.record_batch(
                    {"a": tile["component"].take(a), "b": tile["component"].take(b)}
                )

    def verify_in_bulk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _batch_candidate_tiles(batches, meeting):
            if edges := list(_batched_spanning_edges(tiles, comparer)):
                yield pa.record_batch(
                    [pa.array(nodes, arrow_type) for nodes in zip(*edges)], ["a", "b"]
                )

    arrow_type = to_arrow_type(seats.schema["component"].dataType)
    sql_type = seats.schema["component"].dataType.simpleString()
    return (
        seats.repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "side")
        .mapInArrow(
            verify_in_bulk if in_bulk else verify, f"a {sql_type}, b {sql_type}"
        )
    )


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per tile. The input must be sorted by tile."""
    for rows, offsets in _iter_tile_aligned_batches(batches):
        yield from (rows[start:stop] for start, stop in pairwise(offsets.tolist()))


def _iter_tile_aligned_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches with their tile offsets, realigned so that no tile spans two batches."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        bucket = rows["bucket"].to_numpy()
        tile = rows["tile"].to_numpy()
        is_tile_start = np.append(
            True, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])
        )
        starts = np.flatnonzero(is_tile_start)
        yield rows[: starts[-1]], starts
        carryover = [rows[starts[-1] :]]
    yield from ((rows, np.array([0, len(rows)])) for rows in carryover)


def _make_first_shared_bucket_filter(
    tile: pa.RecordBatch,
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a predicate that accepts a pair only in the first LSH table where its items collide."""
    buckets = tile["buckets"].flatten().to_numpy().reshape(len(tile), -1)
    tables = np.argmax(buckets == tile["bucket"].to_numpy()[:, None], axis=1)
    earlier = buckets[:, : tables.max()]
    is_later = np.arange(tables.max()) >= tables[:, None]
    return lambda row, others: ((earlier[others] != earlier[row]) | is_later[row]).all(
        axis=1
    )


def _shared_bucket_predicate(
    tile: pa.RecordBatch,
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a predicate that accepts pairs sharing at least one of the merged buckets."""
    buckets, offsets = from_lists(tile["buckets"])
    bucket_ids, inverse = np.unique(buckets, return_inverse=True)
    words, bits = np.divmod(offsets_to_segment_ids(offsets), 64)
    bitsets = np.zeros((len(bucket_ids), -(-len(tile) // 64)), "<u8")
    np.add.at(
        bitsets.ravel(), inverse * bitsets.shape[1] + words, 1 << bits.view(np.uint64)
    )
    neighbours = np.bitwise_or.reduceat(bitsets.take(inverse, axis=0), offsets[:-1])
    shares_bucket = np.unpackbits(
        neighbours.view(np.uint8), axis=1, bitorder="little"
    ).view(bool)
    return lambda row, others: shares_bucket[row, others]


def _spanning_edges(
    tile: pa.RecordBatch, comparer: Comparer, meeting: PairFilter
) -> Iterator[tuple[int, int]]:
    """Yield pairs of similar rows that form a spanning forest over this tile's components."""
    is_candidate = meeting(tile)
    labels = tile["component"].dictionary_encode().indices.to_numpy().copy()
    side = tile["side"].to_numpy()
    paired_side = tile["facing"].to_numpy()
    is_similar = None
    for row in np.flatnonzero(side <= paired_side):
        others = row + np.flatnonzero(
            (side[row:] == paired_side[row]) & (labels[row:] != labels[row])
        )
        others = others[is_candidate(row, others)]
        if len(others) == 0:
            continue
        is_similar = is_similar or comparer(tile["payload"].to_pylist())
        for other in others[is_similar(row, others)]:
            if labels[other] != labels[row]:
                labels[labels == labels[other]] = labels[row]
                yield row, other


def _batch_candidate_tiles(
    batches: Iterable[pa.RecordBatch], meeting: PairFilter
) -> Iterator[list[_OpenTile]]:
    """Yield size-bounded batches of tiles with their cross-component candidate pairs."""
    buffer, buffer_bytes = [], 0
    for tile, pair_mask, ranks in _iter_pair_blocks(batches):
        components = tile["component"].to_numpy(zero_copy_only=False)
        pairs = np.array(np.nonzero(pair_mask & (components[:, None] != components)))
        pairs = pairs[:, meeting(tile)(*pairs)]
        if pairs.size:
            payloads = _listed(tile["payload"])
            buffer.append(
                _OpenTile(components.tolist(), payloads, pairs, ranks[pairs[0]])
            )
            buffer_bytes += pairs.nbytes + sum(map(len, payloads))
        if buffer_bytes >= _BULK_BYTES:
            yield buffer
            buffer, buffer_bytes = [], 0
    if buffer:
        yield buffer


def _iter_pair_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield blocks of rows with a pair mask and each row's rank within its tile or chunk.

    Large tiles are chunked with ``_split_tile``; adjacent small tiles are combined into one block.
    """
    for rows, offsets in _iter_tile_aligned_batches(batches):
        is_large = np.diff(offsets) > _FEW_ROWS
        for start, stop in pairwise(
            run_offsets(offsets[:-1] // _FEW_ROWS * 2 + is_large).tolist()
        ):
            block = rows[offsets[start] : offsets[stop]]
            if is_large[start]:
                yield from (
                    (chunk, mask, np.arange(len(chunk)))
                    for chunk, mask in _split_tile(block)
                )
                continue
            tile_ids = offsets_to_segment_ids(offsets[start : stop + 1])
            is_paired = block["facing"].to_numpy()[:, None] == block["side"].to_numpy()
            ranks = concat_ranges(0, np.diff(offsets[start : stop + 1]))
            yield block, (tile_ids[:, None] == tile_ids) & (
                ranks[:, None] < ranks
            ) & is_paired, ranks


def _split_tile(tile: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split a tile into small chunks with pair masks that cover each pair exactly once."""
    side = tile["side"].to_numpy()
    paired_side = tile["facing"].to_numpy()
    slices = [
        slice(start, min(start + _PIECE_ROWS, side_stop))
        for side_start, side_stop in pairwise(run_offsets(side).tolist())
        for start in range(side_start, side_stop, _PIECE_ROWS)
    ]
    for a, b in combinations_with_replacement(slices, 2):
        if paired_side[a.start] == side[b.start]:
            rows = tile[a] if a == b else pa.concat_batches([tile[a], tile[b]])
            rank = np.arange(len(rows))
            if a != b:
                rank = rank >= a.stop - a.start
            yield rows, rank[:, None] < rank


def _listed(payloads: pa.Array) -> list[bytes]:
    return payloads.to_numpy(zero_copy_only=False).tolist()


def _batched_spanning_edges(
    tiles: list[_OpenTile], comparer: Comparer
) -> Iterator[tuple]:
    """Yield a spanning forest of the components connected by similar pairs in a batch of tiles."""
    component_ids, component_idx = np.unique(
        [component for tile in tiles for component in tile.components],
        return_inverse=True,
    )
    is_similar = comparer([payload for tile in tiles for payload in tile.payloads])
    starts = sizes_to_offsets([len(tile.payloads) for tile in tiles])
    pairs = np.hstack([tile.pairs + start for tile, start in zip(tiles, starts)])
    rounds = np.searchsorted(
        _TURNS, np.concatenate([tile.ranks for tile in tiles]), "right"
    )
    labels = np.arange(len(component_ids))
    for round_idx in range(len(_TURNS) + 1):
        candidates = pairs[:, rounds == round_idx]
        candidates = candidates[:, np.not_equal(*labels[component_idx[candidates]])]
        for a, b in component_idx[candidates[:, is_similar(*candidates)]].T.tolist():
            if labels[a] != labels[b]:
                labels[labels == labels[b]] = labels[a]
                yield component_ids[a].item(), component_ids[b].item()
