"""The posts table used by every analysis, and its derived time and location columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null, expr, hour, lit, minute

from tagtide.functions import geo, times
from tagtide.operators.once import with_materialized_column

ALL_HOURS = (0, 23)


def as_posts(records: DataFrame) -> DataFrame:
    """Normalize feed records, decoded dumps or an ingested table to the posts schema.

    Analyses use ``id``, the timestamp ``ts``, the local time ``local_ts`` and ``country``. Other
    columns are preserved, and Catalyst prunes those that a query does not read.
    """
    columns = set(records.columns)
    posts = records
    if "post_id" in columns and "id" not in columns:
        posts = posts.withColumnRenamed("post_id", "id")
    if "place" in columns and "country" not in columns:
        posts = posts.withColumn("country", expr("place.country"))
    if "created_at" in columns and "local_ts" not in columns:
        posts = posts.withColumn("ts", times.parse_timestamp("created_at"))
        posts = posts.withColumn(
            "local_ts", times.to_local_timestamp("created_at", "ts")
        )
    return posts


def filter_valid_time(posts: DataFrame) -> DataFrame:
    """Keep posts with a valid timestamp."""
    parsed = with_materialized_column(posts, "_time", expr("struct(ts, local_ts)"))
    return parsed.filter("_time.ts IS NOT NULL").selectExpr(
        "* EXCEPT (ts, local_ts, _time)", "_time.*"
    )


def filter_hours(posts: DataFrame, first_hour: int, last_hour: int) -> DataFrame:
    """Keep posts whose local hour is in an inclusive range. Ranges do not wrap at midnight."""
    return filter_valid_time(posts).filter(
        f"hour(local_ts) BETWEEN {first_hour:d} AND {last_hour:d}"
    )


def filter_key_equals(df: DataFrame, key: str, value: str | None) -> DataFrame:
    """Keep rows where ``key`` equals ``value`` (case-sensitive). None matches nulls."""
    return df.filter(equal_null(key, lit(value)))


def with_hour(posts: DataFrame) -> DataFrame:
    """Add the local ``hour``, 0 to 23."""
    return posts.withColumn("hour", hour("local_ts"))


def with_minute_of_hour(posts: DataFrame) -> DataFrame:
    """Add the local ``minute``, 0 to 59."""
    return posts.withColumn("minute", minute("local_ts"))


def with_minute_of_day(posts: DataFrame) -> DataFrame:
    """Add the local ``minute_of_day``, 0 to 1439."""
    return posts.withColumn("minute_of_day", times.minute_of_day("local_ts"))


def with_day_label(posts: DataFrame) -> DataFrame:
    """Add the written date's ``day_label``, such as ``THURSDAY FEBRUARY``."""
    return posts.withColumn("day_label", times.day_label("local_ts"))


def with_slot(posts: DataFrame, seconds: int) -> DataFrame:
    """Add ``slot``, the index of the UTC time bucket of length ``seconds`` that contains ``ts``."""
    return posts.withColumn("slot", times.to_time_slot("ts", seconds))


def with_point(posts: DataFrame) -> DataFrame:
    """Add ``longitude`` and ``latitude``, both null for posts without valid coordinates."""
    parsed = posts.withColumn("_point", geo.parse_point("coordinates", "geo"))
    return parsed.selectExpr("* EXCEPT (_point)", "_point.*")


def assign_grid_cells(posts: DataFrame) -> DataFrame:
    """Keep geotagged posts and add their ``lon_cell`` and ``lat_cell`` on a one-degree grid."""
    return (
        with_point(posts)
        .filter("longitude IS NOT NULL")
        .selectExpr(
            "*", "int(floor(longitude)) AS lon_cell", "int(floor(latitude)) AS lat_cell"
        )
    )
