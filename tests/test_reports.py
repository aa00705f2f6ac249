"""End-to-end tests for the report jobs and the CLI, from input files to output files."""

import json

import pytest

from tagtide import cli
from tagtide.jobs import all_reports, investigation, reports
from tagtide.operators import ranking
from tagtide.sinks.reports import write_counts, write_profiles
from tests import samples
from tests.compare import rows
from tests.costs import recorded_plans
from tests.samples import format_feed_timestamp, read_report_text

TAGGED_WORDS = '#storm, 2\n#"é\\", 1\nstorm\nwarning, 1\n'
ALL_WORDS = TAGGED_WORDS + "storms, 1\n"


@pytest.fixture
def inputs(tmp_path) -> tuple[list[str], str]:
    day1_records = [
        {
            "id": 1,
            "created_at": format_feed_timestamp(0),
            "text": 'the #Storm #"é\\"',
            "place": None,
        },
        {
            "id": 2,
            "created_at": format_feed_timestamp(7200),
            "text": "#Storm storm\nwarning",
        },
        "a line that was damaged for this test",
    ]
    day2_records = [
        {"id": 3, "text": "storms", "place": {"country": "Sudland, Republic of"}}
    ]
    (tmp_path / "stop.txt").write_text("The\n")
    paths = [
        samples.write_dump(tmp_path / "Posts-Day1.json", day1_records),
        samples.write_dump(tmp_path / "Posts-Day2.json", day2_records),
    ]
    return paths, str(tmp_path / "stop.txt")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


def test_event_timeframe_reports_start_and_end(spark, inputs, output):
    reports.event_timeframe(spark, *inputs, str(output))
    expected = f"#Storm started at {format_feed_timestamp(0)} and ended at {format_feed_timestamp(7200)}\n"
    assert read_report_text(output / "event-timeframe") == expected


def test_profile_is_valid_json_and_overwritten_on_rerun(
    spark, inputs, output, tmp_path
):
    profile_path = output / "Day1-top-10-hashtag.json"
    reports.hashtag_hourly_profile(spark, *inputs, str(output))
    assert json.loads(profile_path.read_bytes()) == {
        '#"é\\"': {"WEDNESDAY FEBRUARY": [1] + [0] * 23},
        "#Storm": {"WEDNESDAY FEBRUARY": [1, 0, 1] + [0] * 21},
    }
    corrected = [{"created_at": format_feed_timestamp(0), "text": "#calm"}]
    samples.write_dump(tmp_path / "Posts-Day1.json", corrected)
    reports.hashtag_hourly_profile(spark, *inputs, str(output))
    assert list(json.loads(profile_path.read_bytes())) == ["#calm"]
    assert list(output.glob("[!._]*")) == [profile_path]


def test_colon_in_profile_filename_is_escaped(spark, output):
    schema = "batch string, hashtag string, day_label string, hours array<bigint>"
    write_profiles(
        samples.make_df(spark, schema, [("06:00", "#rain", "MAY", [1])]), str(output)
    )
    assert (
        output / "06%3A00-top-10-hashtag.json"
    ).read_text() == '{"#rain":{"MAY":[1]}}\n'


def test_texts_are_written_unescaped_once_per_match(spark, inputs, output):
    paths, stop_file = inputs
    reports.keyword_posts(spark, paths[:1], stop_file, "storm", str(output))
    expected = 'the #Storm #"é\\"\n' + "#Storm storm\nwarning\n" * 2
    assert read_report_text(output / "keyword-posts") == expected


def test_keyword_countries_writes_unquoted_ranking_and_field_count(
    spark, inputs, output
):
    with recorded_plans(spark) as plans:
        reports.keyword_countries(spark, *inputs, "storm", str(output))
    assert sum(plan.count("FileScan text") for plan in plans if "json" in plan) == 1
    assert (
        read_report_text(output / "keyword-countries")
        == "null, 3\nSudland, Republic of, 1\n"
    )
    assert (output / "input-fields.txt").read_text() == "Columns: 4\n"


def test_run_reports_writes_field_count(spark, inputs, output):
    all_reports.run_reports(
        spark, *inputs, str(output), keyword="storm", names=["keyword_countries"]
    )
    assert (output / "keyword_countries/input-fields.txt").read_text() == "Columns: 4\n"


def test_top_words_report_exists_only_if_hashtag_occurs(spark, inputs, output):
    for hashtag, is_written in [("#storm", False), ("#Storm", True), ("#storm", False)]:
        reports.top_words_if_hashtag_seen(spark, *inputs, hashtag, str(output))
        assert (output / "top-words").exists() == is_written


def test_investigation_uses_top_hashtag(spark, inputs, output):
    investigation.investigate_event(spark, *inputs, str(output), hours=(2, 2))
    assert read_report_text(output / "event-timeframe").startswith(
        f"#Storm started at {format_feed_timestamp(0)}"
    )
    assert read_report_text(output / "hashtag-words") == TAGGED_WORDS
    assert read_report_text(output / "top-words") == ALL_WORDS
    expected_ranking = '#storm, 3\nstorm\nwarning, 2\n#"é\\", 1\nstorms, 1\n'
    assert read_report_text(output / "ranked-words") == expected_ranking
    assert (
        read_report_text(output / "keyword-countries")
        == "null, 3\nSudland, Republic of, 1\n"
    )
    assert (output / "input-fields.txt").read_text() == "Columns: 4\n"


def test_investigation_uses_explicit_keyword_without_top_hashtag(spark, inputs, output):
    report_names = ["keyword_ranked_words", "hashtag_top_words"]
    summary_df = investigation.investigate_event(
        spark, *inputs, str(output), (9, 9), report_names, keyword="Storms"
    )
    assert [row[:4] for row in rows(summary_df)] == [
        ("fields", None, 4, None),
        (report_names[0], "storms", 1, 1),
    ]
    assert sorted(path.name for path in output.glob("[!.]*")) == [
        "input-fields.txt",
        "ranked-words",
    ]


def test_failed_overwrite_preserves_existing_report(spark, output):
    counts_df = samples.make_df(spark, "word string, n bigint", [("old", 1)])
    write_counts(counts_df, "word", str(output), "list")
    failing_df = counts_df.selectExpr(
        "string(raise_error('a made up failure')) AS word", "n"
    )
    with pytest.raises(Exception, match="made up"):
        write_counts(failing_df, "word", str(output), "list")
    assert read_report_text(output / "list") == "old, 1\n"


def test_keyword_countries_handles_all_null_places(spark, inputs, output):
    paths, stop_file = inputs
    ranked_df = reports.keyword_countries(
        spark, paths[:1], stop_file, "storm", str(output)
    )
    assert rows(ranked_df) == [(None, 3, 1)]


def test_report_preserves_order_across_part_files(spark, output, many_partitions):
    counts_df = samples.make_df(
        spark, "word string, n bigint", [(f"w{n}", n) for n in range(300)]
    )
    ranked_df = ranking.number_rows(counts_df, ranking.ranking_order("word"))
    write_counts(ranked_df, "word", str(output), "list")
    assert len(list((output / "list").glob("part-*"))) > 1
    assert read_report_text(output / "list") == "".join(
        f"w{n}, {n}\n" for n in reversed(range(300))
    )


def test_rerun_archives_previous_report_and_keeps_unrelated_files(
    spark, inputs, output
):
    reports.keyword_cooccurrence(spark, *inputs, "storms", str(output))
    (output / "notes.txt").write_text("mine")
    reports.keyword_cooccurrence(spark, *inputs, "absent", str(output))
    assert read_report_text(output / "keyword-words") == ""
    assert [read_report_text(path) for path in output.glob("_superseded/*/*")] == [
        "storms, 1\n"
    ]
    assert (output / "notes.txt").read_text() == "mine"


def test_missing_input_raises_before_writing_output(spark, inputs, output):
    paths, stop_file = inputs
    with pytest.raises(FileNotFoundError, match="absent"):
        all_reports.run_reports(
            spark,
            [*paths, f"{paths[0]}.absent"],
            stop_file,
            str(output),
            keyword="storm",
        )
    assert not output.exists()


def test_restart_reruns_only_incomplete_reports(spark, inputs, output, monkeypatch):
    def write_then_fail_on_words(counts_df, key, folder, name):
        write_counts(counts_df, key, folder, name)
        if key == "word":
            raise OSError("a failure made up for this test")

    def run(output_dir):
        summary_df = all_reports.run_reports(
            spark, *inputs, str(output_dir), keyword="storm"
        )
        return sorted(rows(summary_df), key=repr)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(all_reports, "write_counts", write_then_fail_on_words)
        run(output)
    completed_files = set((output / "trending_words").rglob("*"))
    incomplete_files = set((output / "keyword_cooccurrence").rglob("part-*"))

    assert run(output) == run(output.with_name("unbroken"))
    assert set((output / "trending_words").rglob("*")) == completed_files
    assert incomplete_files and not any(part.exists() for part in incomplete_files)


def test_report_is_recomputed_when_parameters_change(spark, inputs, output):
    names = ["trending_words"]
    for hours, n_tokens in [((0, 23), 3), ((2, 2), 2)]:
        summary_df = all_reports.run_reports(
            spark, *inputs, str(output), hours, names=names
        )
        assert summary_df.count() == n_tokens


def test_report_is_recomputed_when_new_dump_matches_glob(
    spark, inputs, output, tmp_path
):
    args = ([f"{tmp_path}/Posts-*"], inputs[1], str(output))
    assert (
        all_reports.run_reports(spark, *args, names=["event_timeframe"]).first().n == 2
    )
    samples.write_dump(
        tmp_path / "Posts-Day3",
        [{"created_at": format_feed_timestamp(0), "text": "#Storm"}],
    )
    assert (
        all_reports.run_reports(spark, *args, names=["event_timeframe"]).first().n == 3
    )


class TestCommandLine:
    @pytest.fixture(autouse=True)
    def shared_session(self, spark, monkeypatch):
        monkeypatch.setattr(cli, "build_session", lambda: spark)

    def test_report(self, inputs, capsys):
        paths, stop_file = inputs
        options = ["--stop-file", stop_file, "--hours", "0", "2", "--top", "1"]
        cli.main(["trending-words", "--dumps", *paths, *options])
        assert "|#Storm|2  |1   |" in capsys.readouterr().out

    @pytest.mark.parametrize(
        ("command", "subject", "expected"),
        [
            ("ranked-words", ["--keyword", "storms"], "storms, 1\n"),
            ("hashtag-words", ["--hashtag", "#Storm"], TAGGED_WORDS),
            ("top-words", ["--hashtag", "#Storm"], ALL_WORDS),
        ],
    )
    def test_word_list(self, inputs, output, command, subject, expected):
        paths, stop_file = inputs
        options = ["--stop-file", stop_file, "--output", str(output), *subject]
        cli.main([command, "--dumps", *paths, *options])
        assert read_report_text(output / command) == expected

    def test_ingest(self, spark, inputs, output, capsys):
        cli.main(["ingest", "--dumps", *inputs[0], "--output", str(output)])
        assert "|Day1 |malformed|1  |" in capsys.readouterr().out
        stored_df = spark.read.parquet(f"{output}/section=posts").select(
            "line_id", "post_id", "batch"
        )
        assert sorted(rows(stored_df)) == [
            (1, 1, "Day1"),
            (2, 2, "Day1"),
            (4, 3, "Day2"),
        ]

    def test_query(self, spark, awkward, output):
        cli.main(
            ["query", "--name", "top_one", "--tables", awkward, "--output", str(output)]
        )
        assert spark.read.parquet(str(output)).first().hashtag == "#Asim"

    def test_stream(self, spark, awkward, tmp_path, output, capsys):
        inbox = str(tmp_path / "inbox")
        samples.records(spark, [samples.post("asim")]).write.parquet(inbox)
        path_options = ["--inbox", inbox, "--output", str(output), "--tables", awkward]
        cli.main(["stream", "--job", "countries", *path_options])
        assert "|asim   |NULL   |1  |" in capsys.readouterr().out
