"""Streaming jobs that ingest and deduplicate posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, sha2, struct, to_json
from pyspark.sql.streaming import DataStreamWriter

from tagtide.functions.literals import in_numbers_sql
from tagtide.functions.times import DAY, MINUTE, parse_timestamp, to_time_slot
from tagtide.jobs.ingest import PostTable, route_lines
from tagtide.operators.lookup import Lookup
from tagtide.storage.scratch import checkpoint_with_partition_values
from tagtide.storage.versioned import ChangeId, VersionedTable
from tagtide.streaming.base import StreamingJob, MergingJob


class StreamingIngest(StreamingJob):
    """Ingests a stream of dump lines into a ``PostTable`` using Spark's exactly-once file sink."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._path = (self.folder / "table").path
        self.table = PostTable(spark, self._path)

    def read(self) -> DataFrame:
        return self.table.posts()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = route_lines(stream).writeStream.format("parquet")
        return writer.partitionBy("section", "batch").option("path", self._path)


class PostDeduplicator(MergingJob):
    """Deduplicates posts by ``id``, ``created_at`` and ``text``, however late a duplicate arrives.

    Duplicates share a ``created_at`` value, so each micro-batch reads only the stored minutes in
    which its posts were created. It reads just their digests and shuffles only those that match.
    """

    _KEY = ("id", "created_at", "text")

    def __init__(self, spark: SparkSession, folder: str, part_seconds: int = DAY):
        super().__init__(spark, folder)
        self._minutes_per_part = max(1, part_seconds // MINUTE)
        self._posts = VersionedTable(
            self.folder / "posts",
            "id bigint, created_at string, text string, minute bigint, digest string",
            f"floor(minute / {self._minutes_per_part})",
            order="minute",
        )

    def absorb(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        if self._posts.has_applied(change_id):
            return
        distinct_posts = batch_df.filter("id IS NOT NULL").select(*self._KEY).distinct()
        hashed_posts = distinct_posts.withColumn(
            "ts", parse_timestamp("created_at")
        ).select(
            *self._KEY,
            coalesce(to_time_slot("ts", MINUTE), lit(0)).alias("minute"),
            sha2(to_json(struct(*self._KEY)), 256).substr(1, 32).alias("digest"),
        )
        incoming_posts, minutes = checkpoint_with_partition_values(
            hashed_posts, "minute"
        )
        stored_posts = self._posts.read(
            {minute // self._minutes_per_part for minute in minutes}
        )
        stored_digests = stored_posts.filter(in_numbers_sql("minute", minutes)).select(
            "digest"
        )
        duplicates = Lookup(incoming_posts.select("digest"), "digest").join(
            stored_digests, "semi"
        )
        self._posts.commit(incoming_posts.join(duplicates, "digest", "anti"), change_id)

    def read(self) -> DataFrame:
        return self._posts.read().select(*self._KEY)
