"""Approximate aggregations using sketches whose size does not grow with the number of posts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg

from tagtide.operators import tokens
from tagtide.operators.counts import count_by
from tagtide.operators.series import count_vector
from tagtide.operators.stop_list import StopList

# 2^14 registers estimate a distinct count with a standard error of about 0.8%.
_HLL_REGISTER_BITS = 14


def find_heavy_hitters(
    posts: DataFrame, stop: StopList, one_in: int = 500
) -> DataFrame:
    """Find each batch's heavy hitters with a frequent-items sketch that discards the long tail.

    The threshold is 1 / ``one_in`` of the batch's occurrences. Every token that reaches it is
    returned, none below half of it is, and the estimation error is at most a quarter of it.
    """
    # A sketch with m counters has an error below 3.5 / m of the total.
    n_counters = 20 * one_in
    sketches = (
        tokens.token_occurrences(posts, stop)
        .groupBy("batch")
        .agg(
            expr(f"approx_top_k(token, {2 * one_in:d}, {n_counters:d}) AS leaders"),
            expr("count(1) AS n_total"),
        )
    )
    estimates = sketches.selectExpr(
        "batch", "inline(leaders) AS (token, n_estimate)", "n_total"
    )
    return estimates.filter(f"{4 * one_in:d} * n_estimate >= 3 * n_total")


def author_sketches(posts: DataFrame, stop: StopList) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of authors per hashtag and batch."""
    occurrences = tokens.hashtag_occurrences(posts.filter("user_id IS NOT NULL"), stop)
    sketch = hll_sketch_agg("user_id", _HLL_REGISTER_BITS)
    return occurrences.groupBy("hashtag", "batch").agg(sketch.alias("sketch"))


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per hashtag and batch. Rows with a null batch cover all batches."""
    merged_sketches = sketches.groupBy("hashtag").agg(
        expr("hll_union_agg(sketch) AS sketch")
    )
    return sketches.unionByName(merged_sketches, allowMissingColumns=True).selectExpr(
        "hashtag", "batch", "hll_sketch_estimate(sketch) AS n_authors"
    )


def event_quantiles(
    posts: DataFrame, stop: StopList, accuracy: int = 1_000
) -> DataFrame:
    """Estimate each hashtag's p5, p50 and p95 timestamps, within a rank error of 1 / ``accuracy``."""
    quantiles_sql = (
        f"percentile_approx(unix_seconds(ts), array(0.05, 0.5, 0.95), {accuracy:d})"
    )
    return (
        tokens.dated_hashtag_occurrences(posts, stop)
        .groupBy("hashtag")
        .agg(expr("count(1) AS n"), expr(f"{quantiles_sql} AS seconds"))
        .selectExpr(
            "hashtag",
            "n",
            "timestamp_seconds(seconds[0]) AS start_ts",
            "timestamp_seconds(seconds[1]) AS middle_ts",
            "timestamp_seconds(seconds[2]) AS end_ts",
        )
    )


@dataclass(frozen=True)
class WordSketch:
    """A count-min sketch of each batch's words, with ``depth`` rows of ``width`` counters.

    Counts are never underestimated. The probability of overestimating by more than 1/1000 of the
    batch's word count is at most (1000 / ``width``) ^ ``depth``.
    """

    depth: int = 4
    width: int = 8_192

    def summarize(self, posts: DataFrame, stop: StopList) -> DataFrame:
        """Build one ``counters`` array per batch, including batches without words."""
        cell_updates = tokens.word_occurrences(posts, stop).selectExpr(
            "batch", self._cells("word")
        )
        n_counters = self.depth * self.width
        sketches = count_vector(
            count_by(cell_updates, "batch", "cell"),
            ["batch"],
            "cell",
            n_counters,
            "counters",
        )
        return (
            posts.select("batch")
            .distinct()
            .join(sketches, "batch", "left")
            .selectExpr(
                "batch",
                f"coalesce(counters, array_repeat(0L, {n_counters})) AS counters",
            )
        )

    def estimate(self, sketches: DataFrame, keywords: DataFrame) -> DataFrame:
        """Estimate the whole-word count of each ``keyword`` per batch, using only the sketches."""
        total_sql = f"aggregate(slice(counters, 1, {self.width:d}), 0L, (total, n) -> total + n)"
        cells = sketches.selectExpr("*", f"{total_sql} AS n_total").selectExpr(
            "batch", "n_total", "posexplode(counters) AS (cell, n)"
        )
        return (
            cells.join(keywords.selectExpr("keyword", self._cells("keyword")), "cell")
            .groupBy("keyword", "batch")
            .agg(expr("min(n) AS n_estimate"), expr("max(n_total) AS n_total"))
        )

    def _cells(self, word_column: str) -> str:
        cells_sql = ", ".join(
            f"{row * self.width} + int(pmod(xxhash64({row}, {word_column}), {self.width:d}))"
            for row in range(self.depth)
        )
        return f"explode(array({cells_sql})) AS cell"
