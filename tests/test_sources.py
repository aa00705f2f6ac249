"""Tests for reading dumps and stop word files. The malformed lines are synthetic."""

import gzip

import pytest

from tagtide import as_posts
from tagtide.analyses import dump_quality
from tagtide.operators import tokens
from tagtide.sources import dumps, stop_files
from tests import samples
from tests.compare import rows


def test_skips_malformed_lines_and_nulls_only_mistyped_fields(spark, tmp_path):
    contents = [
        {"id": 2**62 + 1, "text": "exact id", "place": {"country": "Norland"}},
        {"id": "x", "place": "nowhere", "text": "mistyped"},
        samples.delete_notice(1),
        '{"id":4,"text":"cut off',
        '{"id":5,"text":"glued"}{"id":6}',
        '[{"id":7,"text":"in a list"}]',
        "",
    ]
    posts = dumps.read_posts(
        spark, [samples.write_dump(tmp_path / "Day1.json", contents)]
    )
    assert rows(posts.select("id", "text", "country")) == [
        (2**62 + 1, "exact id", "Norland"),
        (None, "mistyped", None),
        (None, None, None),
    ]


def test_rejects_lines_that_break_out_of_json_envelope(spark):
    contents = [
        '{"text":"x"}],"z":[1',
        '{"text":"y"}],"closed":true} junk',
        '{"text":"z"},{}]}',
    ]
    lines_df = samples.lines(
        spark, [(line_id, "f", line) for line_id, line in enumerate(contents)]
    )
    assert (
        rows(dumps.classify_lines(lines_df, []).select("reason"))
        == [("malformed",)] * 3
    )
    assert dumps.parse_untyped_records(lines_df).isEmpty()


@pytest.mark.parametrize(
    ("name", "batch"),
    [
        ("Day9.v1/Posts-Day12-Day3.json", "Day12"),
        ("Day9/back fill+é%.json", "back fill+é%.json"),
    ],
)
def test_batch_is_derived_from_filename_only(spark, tmp_path, name, batch):
    path = samples.write_dump(tmp_path / name, [{"text": "hi"}])
    assert rows(dumps.read_posts(spark, [path]).select("batch")) == [(batch,)]


def test_reads_glob_patterns_and_compressed_dumps(spark, tmp_path):
    samples.write_dump(
        tmp_path / "Day1.json", [{"user": {"id": 1, "screen_name": "ann"}}]
    )
    (tmp_path / "Day2.json.gz").write_bytes(gzip.compress(b'{"user":{"id":2}}\r\n'))
    posts = dumps.read_posts(spark, [f"{tmp_path}/Day*"]).select(
        "batch", "user_id", "screen_name"
    )
    assert sorted(rows(posts)) == [("Day1", 1, "ann"), ("Day2", 2, None)]


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    samples.write_dump(tmp_path / "a.json", map(str, range(1, 200)))
    samples.write_dump(tmp_path / "b.json", map(str, range(200, 500)))
    with samples.configured(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        numbered_lines = rows(
            dumps.read_numbered_lines(spark, [str(tmp_path)]).drop("file_path")
        )
    assert sorted(numbered_lines) == [
        (line_id, str(line_id)) for line_id in range(1, 500)
    ]


def test_keyword_prefilter_keeps_every_line_that_could_match(spark):
    contents = [
        '{"text":"RAIN"}',
        r'{"text":"r\u0061in"}',
        r'{"text":"a\/b"}',
        '{"text":"sun"}',
    ]
    lines_df = samples.lines(
        spark, [(line_id, "f", line) for line_id, line in enumerate(contents)]
    )
    assert rows(dumps.prefilter_by_keyword(lines_df, "Rain").select("line_id")) == [
        (0,),
        (1,),
    ]
    assert dumps.prefilter_by_keyword(lines_df, "a/b").count() == 4


def test_inferred_schema_keeps_undeclared_fields_and_handles_null_places(
    spark, tmp_path
):
    contents = [{"text": "the rain", "place": None, "likes": 3}, "{cut off"]
    posts = as_posts(
        dumps.read_with_inferred_schema(
            spark, [samples.write_dump(tmp_path / "d", contents)]
        )
    )
    occurrences_df = tokens.word_occurrences(
        posts, stop_files.load_builtin_stop_list(spark)
    )
    assert rows(occurrences_df.select("word", "likes")) == [("rain", 3)]


def test_schema_by_file_finds_deeply_nested_fields(spark):
    nested_json = '{"k":' * 8 + '[{"unseen":1}]' + "}" * 8
    fields_df = dump_quality.schema_by_file(
        samples.lines(spark, [(1, "f", nested_json), (2, "f", nested_json)])
    )
    json_types = ["object"] * 7 + ["array"]
    expected = [
        ("f", ".".join("k" * depth), json_type, 2, 1)
        for depth, json_type in enumerate(json_types, 1)
    ]
    assert sorted(rows(fields_df)) == expected


def test_reads_stop_file_with_mixed_line_endings_and_no_trailing_newline(
    spark, tmp_path
):
    path = tmp_path / "stop.txt"
    path.write_bytes("ÉTÉ\r\n été\t\n\r\naujourd'hui\r\ndeux mots\nceux-ci".encode())
    expected = {"été": 2, "": 1, "aujourd'hui": 1, "deux mots": 1, "ceux-ci": 1}
    assert dict(rows(stop_files.read_stop_words(spark, str(path)))) == expected
