"""Aggregate corpus-wide counts into a fixed-size array."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.batches import SLICE_BYTES, TextBatch, iter_text_slices


def count_slots(
    df: DataFrame,
    extract_slots: Callable[[pa.RecordBatch, TextBatch], np.ndarray],
    n_slots: int,
    slice_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Return a histogram of the slot indices that ``extract_slots`` produces over ``df``.

    ``extract_slots`` receives each slice's non-text columns and its ``text`` column.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots, dtype=np.int64)
        for other_columns, texts in iter_text_slices(batches, slice_bytes):
            np.add.at(counts, extract_slots(other_columns, texts), 1)
        nonzero_slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": nonzero_slots, "n": counts[nonzero_slots]})

    totals = (
        df.mapInArrow(count_partition, "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
    )
    totals_table = totals.toArrow()
    counts = np.zeros(n_slots, dtype=np.int64)
    counts[totals_table["slot"].to_numpy()] = totals_table["n"].to_numpy()
    return counts
