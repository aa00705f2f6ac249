"""Detect feed issues that distort trends: outages, late-arriving posts and automated accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagtide.functions.times import DAY, HOUR, MINUTE, to_time_slot, slot_start
from tagtide.operators.counts import count_by, sum_by
from tagtide.operators.posts import filter_valid_time, with_slot
from tagtide.storage.scratch import checkpoint_reliably


def arrival_delays(posts: DataFrame) -> DataFrame:
    """Count timestamped posts per batch by arrival delay: within a minute, hour, day or later.

    Use this to decide how long reports should wait for data and to set streaming watermarks.
    """
    delay_sql = "(unix_micros(received_at) - unix_micros(ts)) / 1000000"
    bucket_sql = f"""CASE
        WHEN received_at IS NULL THEN 'unknown'
        WHEN {delay_sql} < 0 THEN 'early'
        WHEN {delay_sql} <= {MINUTE} THEN 'minute'
        WHEN {delay_sql} <= {HOUR} THEN 'hour'
        WHEN {delay_sql} <= {DAY} THEN 'day'
        ELSE 'later'
    END AS delay"""
    counts = count_by(
        filter_valid_time(posts).selectExpr("batch", bucket_sql), "batch", "delay"
    )
    return counts.selectExpr("*", "n / sum(n) OVER (PARTITION BY batch) AS share")


def find_scheduled_accounts(
    posts: DataFrame, min_minutes: int = 20, factor: int = 5
) -> DataFrame:
    """Find likely automated accounts that repeatedly post at the same minutes of the hour.

    ``regularity`` is the probability that two of an account's active minutes fall on the same
    minute of the hour, about 1/60 for a human. Returns accounts with at least ``factor`` times that
    baseline and at least ``min_minutes`` active minutes. Counting minutes rather than posts keeps
    a single burst from being mistaken for a schedule.
    """
    valid_posts = filter_valid_time(posts.filter("user_id IS NOT NULL"))
    minute_counts = count_by(with_slot(valid_posts, MINUTE), "user_id", "slot")
    return (
        minute_counts.groupBy("user_id", expr("pmod(slot, 60)"))
        .agg(expr("sum(n) AS n"), expr("count(1) AS active"))
        .groupBy("user_id")
        .agg(
            expr("sum(n) AS n_posts"),
            expr("sum(active) AS n_minutes"),
            expr("sum(active * (active - 1)) AS alike"),
        )
        .filter(f"n_minutes >= {max(min_minutes, 2):d}")
        .filter(f"60 * alike >= {factor:d} * n_minutes * (n_minutes - 1)")
        .selectExpr(
            "* EXCEPT (alike)", "alike / (n_minutes * (n_minutes - 1)) AS regularity"
        )
    )


def detect_outages(
    posts: DataFrame, slot_seconds: int = 10 * MINUTE, min_slots: int = 3
) -> DataFrame:
    """Detect intervals of very low ingestion volume between periods of normal volume.

    A slot is low if it received under 25% of the median count of non-empty slots. An outage is at
    least ``min_slots`` consecutive low slots. ``n_recovered`` counts posts created during the
    outage that arrived after it. After the first aggregation, only per-slot counts are processed.
    """
    received = with_slot(posts.filter("received_at IS NOT NULL"), slot_seconds)
    arrivals = received.withColumn("arrival", to_time_slot("received_at", slot_seconds))
    arrivals = checkpoint_reliably(count_by(arrivals, "slot", "arrival"))
    # Include event-time slots with no arrivals so that their posts can be assigned to an outage.
    active_slots = arrivals.selectExpr(
        "stack(2, arrival, n, slot, 0L) AS (slot, n)"
    ).filter("slot IS NOT NULL")
    slot_counts = sum_by(active_slots, "slot").selectExpr(
        "*", "median(nullif(n, 0)) OVER () AS usual"
    )

    # Each group contains the low slots after a normal slot, plus the normal slot that ends the run.
    normal_slot_sql = "IF(is_low, NULL, slot)"
    preceding_window = (
        "OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    outage_slots = checkpoint_reliably(
        slot_counts.selectExpr("*", "4 * n < usual AS is_low")
        .selectExpr(
            "*",
            f"max({normal_slot_sql}) {preceding_window} + 1 AS opens",
            f"min({normal_slot_sql}) OVER (ORDER BY slot DESC) AS closes",
        )
        .filter(f"closes - opens >= {min_slots:d}")
    )
    recovered = arrivals.join(outage_slots.drop("n"), "slot").filter(
        "is_low AND arrival >= closes"
    )
    return (
        sum_by(
            outage_slots,
            "opens",
            "closes",
            "usual",
            of="IF(is_low, n, 0)",
            name="n_received",
        )
        .join(sum_by(recovered, "opens"), "opens", "left")
        .select(
            slot_start("opens", slot_seconds).alias("start_ts"),
            slot_start("closes", slot_seconds).alias("end_ts"),
            "n_received",
            expr("usual * (closes - opens) AS n_expected"),
            expr("coalesce(n, 0) AS n_recovered"),
        )
    )
