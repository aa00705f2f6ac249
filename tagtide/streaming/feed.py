"""Read incoming files as a stream and replay captured data through the same source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagtide.storage.scratch import new_scratch_path
from tagtide.streaming.base import StreamingJob


def read_inbox(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, up to ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(input_dir)


def replay(
    df: DataFrame, arrival_expr: str, job: StreamingJob, n_batches: int = 3
) -> DataFrame:
    """Replay all rows of ``df`` through a new job in micro-batches and return its result.

    ``arrival_expr`` is an integer SQL expression that orders the rows, nulls first. The job stops
    after each micro-batch and resumes from its checkpoint, as it does when run by a scheduler.
    """
    spark = df.sparkSession
    percentiles_sql = ", ".join(
        f"{batch_num / n_batches}D" for batch_num in range(1, n_batches + 1)
    )
    boundaries = df.selectExpr(
        f"percentile_approx({arrival_expr}, array({percentiles_sql}), 100)"
    ).first()[0]
    boundary_checks = [
        f"IF({arrival_expr} > {boundary:d}, 1, 0)"
        for boundary in (boundaries or [])[:-1]
    ]
    batched_df = df.selectExpr(
        "*", f"{' + '.join(['1', *boundary_checks])} AS delivery"
    )

    replay_dir = new_scratch_path(spark, "replay")
    staging_dir = replay_dir / "waiting"
    input_dir = replay_dir / "inbox"
    batched_df.write.partitionBy("delivery").parquet(staging_dir.path)
    for batch_num in range(1, n_batches + 1):
        batch_dir = staging_dir / f"delivery={batch_num}"
        if batch_dir.exists():
            batch_dir.move_to(input_dir / str(batch_num))
            job.start(read_inbox(spark, input_dir.path, df.schema)).awaitTermination()
    return job.read()
