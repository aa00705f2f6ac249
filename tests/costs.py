"""Helpers for inspecting the physical plans, shuffles and writes triggered by a block of code."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tagtide.storage import scratch
from tests import samples


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the physical plan of each DataFrame that the block checkpoints, writes or collects."""
    plans = []

    def wrap_action(action):
        def wrapper(self, *args, **kwargs):
            plans.append(
                get_physical_plan(
                    self._df if isinstance(self, DataFrameWriter) else self
                )
            )
            return action(self, *args, **kwargs)

        return wrapper

    actions = {
        type(spark.range(0)): ("checkpoint", "collect", "toArrow"),
        DataFrameWriter: ("parquet", "text"),
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for name in method_names:
                patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        yield plans


@dataclass
class Cost:
    shuffled_bytes: int = 0
    written_rows: int = 0


@contextmanager
def measured_cost(spark: SparkSession, folder: Path) -> Iterator[Cost]:
    """Measure the block's shuffle bytes and the rows in the Parquet files it adds to a folder."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    roots = [Path(root) for root in disk_manager.localDirsString()]

    def list_files() -> set[Path]:
        return {
            *folder.rglob("*.parquet"),
            *(f for root in roots for f in root.glob("*/shuffle_*.data")),
        }

    existing_files, cost = list_files(), Cost()
    yield cost
    for file in list_files() - existing_files:
        if file.suffix == ".data":
            cost.shuffled_bytes += file.stat().st_size
        else:
            cost.written_rows += pq.read_metadata(file).num_rows


@contextmanager
def disk_limit(spark: SparkSession, megabytes: float) -> Iterator[None]:
    """Assert that the block's shuffle files, checkpoints and remaining tables fit a size limit."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    # Use an isolated checkpoint directory, since other sessions may write to the shared one.
    shared_dir = scratch.checkpoint_root(spark)
    isolated_dir = tempfile.mkdtemp(prefix="tagtide-")
    roots = [*disk_manager.localDirsString(), isolated_dir]

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (f for root in roots for f in Path(root).rglob("*")):
            with suppress(FileNotFoundError):
                if file.suffix == ".data" or file.name.startswith("part-"):
                    sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_file_sizes()
    dummy_key = "spark.tagtide.unused"
    with pytest.MonkeyPatch.context() as patch, samples.configured(
        spark, {dummy_key: "false"}
    ):
        patch.setattr(scratch, "_SHUFFLE_CLEANUP_SETTING", dummy_key)
        patch.setattr(scratch, "checkpoint_root", lambda _: isolated_dir)
        spark.sparkContext.setCheckpointDir(isolated_dir)
        try:
            yield
        finally:
            spark.sparkContext.setCheckpointDir(shared_dir)
    used_mb = (
        sum(
            size
            for file, size in get_file_sizes().items()
            if file not in existing_files
        )
        / 1e6
    )
    assert used_mb <= megabytes, f"{used_mb:.1f} MB on disk"
