"""Stop-list files: UTF-8 text with one entry per line."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.text import stop_key_sql
from tagtide.operators.counts import count_by
from tagtide.operators.stop_list import StopList


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or a directory of part files into an ``entry`` column.

    Carriage returns from CRLF line endings are preserved until the entry is trimmed.
    """
    return spark.read.text(path, lineSep="\n").selectExpr("value AS entry")


def write_entries(entries_df: DataFrame, path: str) -> None:
    """Write the ``entry`` column as text that ``read_entries`` can read back."""
    entries_df.select("entry").write.text(path)


def read_stop_list(spark: SparkSession, path: str) -> StopList:
    return StopList(read_entries(spark, path))


def load_builtin_stop_list(spark: SparkSession, language: str = "english") -> StopList:
    """Load Spark's default stop words for a language, for users without a custom list."""
    return StopList.of(spark, StopWordsRemover.loadDefaultStopWords(language))


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Return each distinct lowercased, trimmed ``word`` in a file with its line count ``n``."""
    words_df = read_entries(spark, path).selectExpr(f"{stop_key_sql('entry')} AS word")
    return count_by(words_df, "word")
