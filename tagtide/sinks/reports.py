"""Writers for UTF-8 text and JSON reports.

A text report is a directory of part files that preserve the DataFrame's row order when read in
filename order. A rewritten report replaces the previous version only once it is complete, and the
previous version is archived in ``_superseded``.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, format_string

from tagtide.storage.paths import SharedPath

# Line format for count reports and filename template for per-batch profiles.
_COUNT_LINE_FORMAT = "%s, %d"
_PROFILE_FILENAME_TEMPLATE = "{batch}-top-{k}-hashtag.json"


def write_lines(df: DataFrame, column: str, output: str, name: str) -> str:
    """Write one unescaped column value per line and return the directory ``output/name``."""
    root = SharedPath(df.sparkSession, output)
    target = root / name
    with root.draft() as staging_dir:
        df.select(column).write.text(staging_dir.path)
        target.set_aside(root)
        staging_dir.move_to(target)
    return target.path


def write_counts(counts_df: DataFrame, key: str, output: str, name: str) -> str:
    """Write unquoted ``<key>, <n>`` lines using ``write_lines``. A null key prints as null."""
    lines_df = counts_df.select(
        format_string(_COUNT_LINE_FORMAT, key, "n").alias("line")
    )
    return write_lines(lines_df, "line", output, name)


def write_field_count(n_fields: int, output_dir: SharedPath) -> None:
    """Write the input's top-level field count as a quick indicator of schema drift."""
    target = output_dir / "input-fields.txt"
    target.set_aside(output_dir)
    target.publish_text(f"Columns: {n_fields}\n")


def build_profile_documents(profile: DataFrame) -> DataFrame:
    """Serialize each batch of an hourly profile as JSON: ``{hashtag: {day_label: [24 counts]}}``."""
    days_sql = (
        "map_from_entries(sort_array(collect_list(struct(day_label, hours)))) AS days"
    )
    comparator_sql = "(x, y) -> IF(x.hashtag < y.hashtag, -1, 1)"
    hashtags_sql = f"map_from_entries(array_sort(collect_list(struct(hashtag, days)), {comparator_sql}))"
    return (
        profile.groupBy("batch", "hashtag")
        .agg(expr(days_sql))
        .groupBy("batch")
        .agg(expr(f"to_json({hashtags_sql}) AS document"))
    )


def write_profiles(profile: DataFrame, output: str, k: int = 10) -> None:
    """Write one ``<batch>-top-<k>-hashtag.json`` file per batch."""
    root = SharedPath(profile.sparkSession, output)
    filename = format_string(
        _PROFILE_FILENAME_TEMPLATE.format(batch="%s", k=k), "batch"
    )
    documents_df = build_profile_documents(profile).select(
        filename.alias("name"), "document"
    )
    with root.draft() as staging_dir:
        documents_df.write.partitionBy("name").text(staging_dir.path)
        for partition_dir in staging_dir.glob("name=*"):
            (part_file,) = partition_dir.glob("part-*")
            # Hadoop file systems do not allow colons in filenames.
            target = root / unquote(partition_dir.name.removeprefix("name=")).replace(
                ":", "%3A"
            )
            target.set_aside(root)
            part_file.move_to(target)
