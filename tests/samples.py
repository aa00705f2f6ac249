"""Builders for small test inputs. All posts, accounts and links in the tests are synthetic."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide import as_posts
from tagtide.sources.tables import SCHEMAS
from tagtide.storage.paths import SharedPath

STOP_WORDS = ["the", "a", "is", "rt"]
START = datetime(2024, 2, 28)


def timestamp_at(seconds: int) -> datetime:
    """Return ``START`` plus ``seconds`` as a naive UTC datetime, matching ``compare.rows``."""
    return START + timedelta(seconds=seconds)


def format_feed_timestamp(seconds: int) -> str:
    return timestamp_at(seconds).strftime("%a %b %d %H:%M:%S +0000 %Y")


def post(text: str | None, at: int = 0, delay: int = 0, **fields: object) -> dict:
    """Build a feed record created ``at`` seconds after ``START`` and received ``delay`` later."""
    received_at = timestamp_at(at + delay).replace(tzinfo=UTC)
    defaults = {
        "id": 1,
        "created_at": format_feed_timestamp(at),
        "batch": "Day1",
        "received_at": received_at,
    }
    return {"text": text, **defaults, **fields}


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing fields are null."""
    struct = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def records(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, SCHEMAS["raw_posts"], rows)


def posts(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return as_posts(records(spark, rows))


def lines(
    spark: SparkSession, rows: Iterable[tuple[int, str, dict | str]]
) -> DataFrame:
    """Create a DataFrame of dump lines from (line ID, file path, record or raw line) tuples."""
    encoded = [(line_id, path, _as_line(content)) for line_id, path, content in rows]
    return make_df(spark, SCHEMAS["dump_lines"], encoded)


def delete_notice(post_id: int) -> dict:
    return {"delete": {"status": {"id": post_id}}}


def write_dump(path: Path, contents: Iterable[dict | str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{_as_line(content)}\n" for content in contents), encoding="utf-8"
    )
    return str(path)


def read_report_text(report_dir: Path) -> str:
    """Read and concatenate a text report's part files in filename order."""
    return b"".join(
        part.read_bytes() for part in sorted(report_dir.glob("part-*"))
    ).decode()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def stop_at_commit(number: int) -> Iterator[None]:
    """Fail the n-th commit after its data is written, and assert that the block raises."""
    original_publish = SharedPath.publish_text
    commit_counter = count(1)

    def publish_or_fail(path: SharedPath, text: str) -> None:
        if next(commit_counter) == number:
            raise OSError("a stop made up for the test")
        original_publish(path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="a stop made up"
    ):
        patch.setattr(SharedPath, "publish_text", publish_or_fail)
        yield


def _as_line(content: dict | str) -> str:
    return content if isinstance(content, str) else json.dumps(content)
