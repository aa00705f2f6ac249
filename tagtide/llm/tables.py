"""Read a corpus, its labels and a benchmark from a directory of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text).
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")
