"""Parquet tables containing captured feed data and the analysts' reference lists."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.posts import as_posts
from tagtide.operators.stop_list import StopList
from tagtide.operators.watchlist import Watchlist
from tagtide.sources.dumps import PLACE_TYPE, POINT_TYPE, write_dumps
from tagtide.sources.stop_files import write_entries
from tagtide.storage.scratch import new_scratch_path

SCHEMAS = {
    "raw_posts": (
        "id bigint, created_at string, text string, lang string, user_id bigint, "
        f"screen_name string, place {PLACE_TYPE}, geo {POINT_TYPE}, coordinates {POINT_TYPE}, "
        "batch string, received_at timestamp"
    ),
    "dump_lines": "line_id bigint, file_path string, raw_line string",
    "sentiment_labels": "post_id bigint, sentiment string",
    "stop_words": "line_no bigint, entry string",
    "stop_words_fr": "line_no bigint, entry string",
    "watch_terms": "term_id bigint, kind string, term string",
    "time_frames": "frame_id bigint, first_hour int, last_hour int",
}


@dataclass(frozen=True)
class Tables:
    """Reader for the tables at ``<folder>/<name>.parquet``, each a file or a directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def posts(self) -> DataFrame:
        return as_posts(self.read("raw_posts"))

    def lines(self) -> DataFrame:
        return self.read("dump_lines")

    def stop_list(self, name: str = "stop_words") -> StopList:
        return StopList(self.read(name))

    def watchlist(self) -> Watchlist:
        return Watchlist(self.read("watch_terms"))

    def dump_files(self) -> list[str]:
        """Export ``dump_lines`` as JSON Lines and return the input paths for file-based jobs."""
        output_dir = new_scratch_path(self.spark, "dumps").path
        write_dumps(self.read("dump_lines"), output_dir)
        return [output_dir]

    def stop_file(self, name: str = "stop_words") -> str:
        """Export a stop list as text and return its path."""
        path = new_scratch_path(self.spark, name).path
        write_entries(self.read(name), path)
        return path
