"""A Parquet table with atomic commits that tracks which inputs have been applied."""

import json
import uuid
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tagtide.storage.paths import SharedPath
from tagtide.storage.scratch import checkpoint_with_partition_values

IDS_PER_RANGE = 2**35

_NUM_ID_PARTITIONS = 64


def id_range_partition_expr(column: str, ids_per_range: int) -> str:
    """Return SQL that partitions ID ranges round-robin, so a period's IDs span few partitions."""
    return f"pmod({column} div {ids_per_range:d}, {_NUM_ID_PARTITIONS})"


class ChangeId(NamedTuple):
    """Idempotency key for an input: a filename, or a stream name and micro-batch ID."""

    source: str
    sequence: int = 0


class VersionedTable:
    """A table of immutable data directories, with numbered commit files listing the active ones.

    An interrupted write leaves only an unreferenced directory, so readers always see a consistent
    snapshot and each change is applied exactly once. Concurrent writers are not supported.

    ``partition_expr`` is an integer SQL expression, such as a day number. Partitions are read and
    replaced independently, so the cost of a change is limited to the partitions it affects.

    With ``combine``, changes are appended as deltas, such as signed counts, so write cost depends
    only on the size of the change. ``combine`` reduces the deltas to the current rows, both on read
    and during compaction. Partition files are sorted by ``order``, so filters on that column can
    skip most Parquet pages.
    """

    # Directories written by this instance are deleted this many commits after being replaced.
    COMMITS_KEPT = 4
    # Tiered compaction: this many directories in a partition, each covering the same number of
    # appends, are merged with the next one. A row is rewritten once per base-16 digit of the append count.
    MAX_FOLDERS = 15

    def __init__(
        self,
        table_dir: SharedPath,
        schema: str,
        partition_expr: str | None = None,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        order: str | None = None,
    ):
        self._folder = table_dir
        self._schema = StructType.fromDDL(schema)
        self._part = partition_expr
        self._combine = combine
        self._order = [order] if order else []
        self._version: int | None = None
        self._state = {"applied": {}, "parts": {}}
        self._own_last_used: dict[str, int] = {}

    def has_applied(self, change_id: ChangeId) -> bool:
        return (
            self._current()["applied"].get(change_id.source, -1) >= change_id.sequence
        )

    def version(self) -> int:
        """Return the number of commits so far."""
        self._current()
        return self._version

    def parts(self) -> set[int]:
        return {int(partition) for partition in self._current()["parts"]}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to the given partitions."""
        return self._combine(self.entries(partitions))

    def entries(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Like ``read``, but skip ``combine``, for callers that need only a few rows."""
        partition_dirs = self._current()["parts"].items()
        selected_dirs = (
            paths
            for partition, paths in partition_dirs
            if partitions is None or int(partition) in partitions
        )
        return self._read_folders([path for paths in selected_dirs for path in paths])

    def append(self, df: DataFrame, change_id: ChangeId) -> None:
        """Append ``df`` unless the change has already been applied."""
        if not self.has_applied(change_id):
            self.commit(df, change_id)

    def commit(
        self,
        df: DataFrame,
        change_id: ChangeId | None = None,
        replacing: Collection[int] = (),
    ) -> None:
        """Add ``df``, drop existing rows in the ``replacing`` partitions and record ``change_id``."""
        state = self._current()
        partition_dirs = {
            partition: paths
            for partition, paths in state["parts"].items()
            if int(partition) not in replacing
        }
        append_counts = {
            partition: state.get("appends", {}).get(partition, 0)
            for partition in partition_dirs
        }
        new_dirs = self._write(df.to(self._schema))
        dirs_to_compact = []
        for partition, path in new_dirs.items():
            append_counts[partition] = append_counts.get(partition, 0) + 1
            partition_dirs[partition] = [*partition_dirs.get(partition, []), path]
            if (n_to_compact := self._folders_to_fold(append_counts[partition])) > 1:
                dirs_to_compact += partition_dirs[partition][-n_to_compact:]
                del partition_dirs[partition][-n_to_compact:]
        compacted_dirs = (
            self._write(
                self._combine(self._read_folders(dirs_to_compact)).to(self._schema)
            )
            if dirs_to_compact
            else {}
        )
        for partition, path in compacted_dirs.items():
            partition_dirs[partition].append(path)
        applied = state["applied"] | (dict([change_id]) if change_id else {})
        state = {"applied": applied, "parts": partition_dirs, "appends": append_counts}
        self._commit_file(self._version + 1).publish_text(json.dumps(state))
        self._version, self._state = self._version + 1, state
        self._drop_own_replaced([*new_dirs.values(), *compacted_dirs.values()])

    def merge(
        self,
        df: DataFrame,
        change_id: ChangeId,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert into the affected partitions; ``combine`` reduces old and new rows to one per key."""
        if self.has_applied(change_id):
            return
        affected_partitions = {0}
        if self._part is not None:
            df, affected_partitions = checkpoint_with_partition_values(df, self._part)
        self.commit(
            combine(self.read(affected_partitions).unionByName(df)),
            change_id,
            replacing=affected_partitions,
        )

    def _folders_to_fold(self, n_appends: int) -> int:
        """Return how many of a partition's newest directories to compact after this append.

        Each trailing zero of ``n_appends`` in base ``MAX_FOLDERS + 1`` adds one compaction tier.
        """
        quotient, remainder = divmod(n_appends, self.MAX_FOLDERS + 1)
        return 1 if remainder else self.MAX_FOLDERS + self._folders_to_fold(quotient)

    def _read_folders(self, relative_paths: list[str]) -> DataFrame:
        paths = [
            (self._folder / relative_path).path for relative_path in relative_paths
        ]
        return self._folder.spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write to a new directory and return each partition's path relative to the table root."""
        relative_path = f"data/{uuid.uuid4().hex}"
        target = self._folder / relative_path
        if self._part is None:
            df.write.parquet(target.path)
            return {"0": relative_path}
        partitioned_df = df.selectExpr("*", f"{self._part} AS part").hint(
            "rebalance", "part"
        )
        sorted_df = partitioned_df.sortWithinPartitions("part", *self._order)
        sorted_df.write.partitionBy("part").parquet(target.path)
        return {
            partition_dir.name.removeprefix(
                "part="
            ): f"{relative_path}/{partition_dir.name}"
            for partition_dir in target.glob("part=*")
        }

    def _drop_own_replaced(self, new_dirs: Collection[str]) -> None:
        self._own_last_used |= dict.fromkeys(new_dirs, self._version)
        active_dirs = {
            path for paths in self._state["parts"].values() for path in paths
        }
        for path, last_used_version in list(self._own_last_used.items()):
            if path in active_dirs:
                self._own_last_used[path] = self._version
            elif self._version - last_used_version > self.COMMITS_KEPT:
                (self._folder / path).discard()
                del self._own_last_used[path]

    def _commit_file(self, version: int) -> SharedPath:
        return self._folder / "commits" / f"v{version:010d}.json"

    def _current(self) -> dict:
        """Return the latest committed state, including new commits from other processes."""
        version = self._version
        if version is None:
            commits = self._folder.glob("commits/v*")
            version = int(commits[-1].name[1:].removesuffix(".json")) if commits else 0
        while self._commit_file(version + 1).exists():
            version += 1
        if version not in (0, self._version):
            self._state = json.loads(self._commit_file(version).read_text())
        self._version = version
        return self._state
