"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Mapping
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, sha2

from tagtide.storage.paths import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    active_dir = context.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if root is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tagtide-")
    if active_dir is None:
        context.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, purpose: str) -> SharedPath:
    """Return a unique path under the shared checkpoint directory."""
    return SharedPath(spark, checkpoint_root(spark)) / f"{purpose}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which provides size statistics and column pruning."""
    return _write_table(rows, new_scratch_path(rows.sparkSession, "table"))


def _write_table(rows: DataFrame, folder: SharedPath, **options: str) -> DataFrame:
    """Write a table and read it back, cleaning up the shuffle files it no longer needs."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.options(compression="zstd", **options).parquet(folder.path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(folder.path)


class Workspace:
    """Context manager that stores a job's intermediate tables and deletes them on exit.

    Iterative jobs keep their state here because checkpoints retain the planner's size estimate.
    That estimate multiplies with every join until planning stalls.
    """

    def __init__(self, spark: SparkSession, options: Mapping[str, str] | None = None):
        """Create a workspace that passes ``options`` to the Parquet writer when storing tables."""
        self._options = options or {}
        self._folder = new_scratch_path(spark, "work")
        self._tables: list[tuple[DataFrame, SharedPath]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.discard()

    def store(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``rows`` as a table, then delete the table ``replacing``, if given."""
        table_dir = self._folder / uuid.uuid4().hex
        table_df = _write_table(rows, table_dir, **self._options)
        self._tables.append((table_df, table_dir))
        for stored_df, stored_dir in self._tables:
            if stored_df is replacing:
                stored_dir.discard()
        return table_df

    def store_measured(
        self, rows: DataFrame, replacing: DataFrame | None = None, **metrics: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``store``, but also compute the named SQL aggregates in the same pass."""
        observed_df, observation = _observe(rows, metrics)
        return self.store(observed_df, replacing), observation.get

    def split(self, rows: DataFrame, column: str) -> Callable[[str], DataFrame]:
        """Write ``rows`` partitioned by a string column and return a per-value reader function."""
        table_dir = self._folder / uuid.uuid4().hex
        rows.withColumn("share", sha2(column, 256)).write.partitionBy("share").parquet(
            table_dir.path
        )

        def read_partition(value: str) -> DataFrame:
            partition_dir = (
                table_dir / f"share={hashlib.sha256(value.encode()).hexdigest()}"
            )
            paths = [partition_dir.path] if partition_dir.exists() else []
            return rows.sparkSession.read.schema(rows.schema).parquet(*paths)

        return read_partition


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``checkpoint_reliably``, but also compute the named SQL aggregates in the same pass."""
    observed_df, observation = _observe(rows, metrics)
    return checkpoint_reliably(observed_df), observation.get


def _observe(rows: DataFrame, metrics: dict[str, str]) -> tuple[DataFrame, Observation]:
    observation = Observation()
    aggregates = [expr(f"{sql} AS {name}") for name, sql in metrics.items()]
    return rows.observe(observation, *aggregates), observation


def checkpoint_with_partition_values(
    rows: DataFrame, partition_expr: str
) -> tuple[DataFrame, set[int]]:
    """Checkpoint ``rows`` and collect the distinct period or bucket numbers of ``partition_expr``."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        rows, parts=f"to_json(collect_set({partition_expr}))"
    )
    return checkpointed_df, set(json.loads(metrics["parts"]))
