"""Parquet tables with Hive-style ``<column>=<value>/batch=<label>`` partitions for portability."""

from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tagtide.storage.paths import SharedPath

# The partition value that Spark writes for an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by ``column`` and then by batch, so that a batch can be reloaded."""

    folder: SharedPath
    schema: str
    column: str

    def replace_batches(
        self, df: DataFrame, batches_to_clear: Collection[str] = ()
    ) -> None:
        """Overwrite the batches in ``df`` and remove the existing rows of ``batches_to_clear``.

        Existing rows stay readable until all new rows are staged; only renames follow. Dynamic
        partition overwrite would leave stale partitions where the new load has no rows, so all of
        a batch's partitions are moved to ``_superseded`` instead. An interrupted load can be rerun.
        """
        with self.folder.draft() as staging_dir:
            df.write.partitionBy(self.column, "batch").parquet(staging_dir.path)
            new_partitions = self._leaves(staging_dir)
            labels = {_parse_batch_label(name) for name in new_partitions} | {
                batch or _HIVE_DEFAULT_PARTITION for batch in batches_to_clear
            }
            stale_partitions = {
                name
                for name in self._leaves(self.folder)
                if _parse_batch_label(name) in labels
            }
            for name in sorted(new_partitions | stale_partitions):
                (self.folder / name).set_aside(self.folder)
                if name in new_partitions:
                    (staging_dir / name).move_to(self.folder / name)

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if nothing has been loaded yet."""
        paths = [self.folder.path] if self.folder.exists() else []
        return (
            self.folder.spark.read.schema(self.schema)
            .parquet(*paths)
            .fillna({"batch": ""})
        )

    def _leaves(self, root: SharedPath) -> set[str]:
        """Return the relative paths of the leaf partition directories."""
        return {
            "/".join(leaf.path.split("/")[-2:])
            for leaf in root.glob(f"{self.column}=*/batch=*")
        }


def _parse_batch_label(partition_path: str) -> str:
    return unquote(partition_path.rpartition("/batch=")[2])
