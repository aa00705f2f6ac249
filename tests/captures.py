"""Synthetic datasets covering all input tables. Many records are deliberately malformed."""

import json
import random
from datetime import UTC, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import delete_notice, timestamp_at

_TEXT = pa.string()
_NUMBER = pa.int64()
_POINT = pa.struct({"type": _TEXT, "coordinates": pa.list_(pa.float64())})
_STOP_LIST = {"line_no": _NUMBER, "entry": _TEXT}
_COLUMNS = {
    "raw_posts": {
        "id": _NUMBER,
        "created_at": _TEXT,
        "text": _TEXT,
        "lang": _TEXT,
        "user_id": _NUMBER,
        "screen_name": _TEXT,
        "place": pa.struct(
            {"country": _TEXT, "country_code": _TEXT, "full_name": _TEXT}
        ),
        "geo": _POINT,
        "coordinates": _POINT,
        "batch": _TEXT,
        "received_at": pa.timestamp("us", "UTC"),
    },
    "dump_lines": {"line_id": _NUMBER, "file_path": _TEXT, "raw_line": _TEXT},
    "sentiment_labels": {"post_id": _NUMBER, "sentiment": _TEXT},
    "stop_words": _STOP_LIST,
    "stop_words_fr": _STOP_LIST,
    "watch_terms": {"term_id": _NUMBER, "kind": _TEXT, "term": _TEXT},
    "time_frames": {
        "frame_id": _NUMBER,
        "first_hour": pa.int32(),
        "last_hour": pa.int32(),
    },
}

_PLAIN_TOKENS = (
    "rain Rain wind hail sun fog the THE le été ÉTÉ asim Asim! basimo drasim".split()
)
_EDGE_CASE_TOKENS = (
    '|||x|😀|Ｚ𝐳|&amp;|don\'t|the,|\tthe|the\n|\r|two\nlines|no break|100%|a.b|${x}|\\|"q"'
    "|http://a.example/asim|Http://a.example|xhttp://a.example|see:https://a.example|HTTPS://A"
    "|@|@Ann|@ann|@ann:|@bob|@bob's|@cy_1.|@é"
    "|#|#ab|#😀|#😀z|#!!!|#stopped|#Stopped\n|#xhttps://a|#xhttp://a|#it's|#asim|#Asim!|#été"
).split("|")
_HASHTAG_GROUPS = [
    "#Asim",
    "#Asim #Gale",
    "#Gale #Surf",
    "#Surf #Tide",
    "#one1 #two2 #three #four #five",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "1709039802",
    "2024-02-28T06:35:39Z",
    "Wed Feb 28 06:35",
    "Fri Feb 30 07:10:53 +0000 2024",
    "Wed Feb 28 24:00:00 +0000 2024",
    "Wed Feb 28 10:00:60 +0000 2024",
    "Wed Feb 28 10:00:00 +1900 2024",
    "Wed Feb 28 10:00:00 +0000 2024 ",
]
_COUNTRIES = [
    None,
    "",
    "Norland",
    "Norland",
    "Île d'Or",
    "Sudland, Republic of",
    "null",
]
_POINTS = [
    None,
    [],
    [1.0],
    [1.0, None],
    [1.0, 2.0, 3.0],
    [float("nan"), 1.0],
    [0.0, 0.0],
    [-0.5, -0.5],
    [1.5, 0.5],
    [2.5, 2.5],
    [180.0, 90.0],
    [-180.0, 90.0],
    [95.0, 40.0],
    [181.0, 0.0],
]
_BATCHES = ["Day1", "Day2", "007", "", "late/a=b", "Day7"]
_FILES = [
    "Day9/Posts-Day1.json",
    "b/Day1-b.json",
    "Day2 Day3+%41.json",
    "a.b/[rest].json",
    "007",
]
_NON_POST_LINES = [
    "",
    " \t",
    "relay closed",
    "{}",
    "null",
    "17",
    '{"limit":{"track":9}}',
    '{"limit":null,"delete":null,"text":null}',
    '{"delete":{}}',
    '{"text":"#Asim cut of',
    '{"text":"#Asim","user":{"id":1}',
    '{"text":"#Asim"} junk',
    '{"text":"#Asim"}{"text":"#Asim"}',
    '{"text":"#Asim"},{"text":"#Asim"}',
    '{"text":"x"}],"z":[1',
    '{"text":"y"}],"closed":true} junk',
    '{"text":"z"},{"a":[1',
    '[{"text":"#Asim"}]',
    "{'text':'#Asim'}",
    '{"Text":"#Asim","":{"":1},"a.b":1.5,"a":{"b":2,"c":{"d":{"e":{"f":[{"g":1}],"h":null}}}}}',
    ' {"text":"notice with #Asim","limit":{"track":1}} ',
]


def write(folder: Path, tables: dict[str, list]) -> str:
    """Write every table as Parquet from dicts or tuples. Omitted tables are written empty."""
    for name, columns in _COLUMNS.items():
        rows = [
            r if isinstance(r, dict) else dict(zip(columns, r))
            for r in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def make_textless_capture() -> dict[str, list]:
    """Build a dataset with only null or blank text, so the analyses have nothing to count."""
    return {
        "raw_posts": [{"batch": "Day1"}, {"batch": "Day7", "id": 1, "text": " "}],
        "dump_lines": [(1, "Day1.json", "{}"), (2, "Day1.json", "")],
        "sentiment_labels": [(1, "neutral")],
        "watch_terms": [(1, "keyword", "asim"), (2, "hashtag", "#Asim")],
        "time_frames": [(1, 0, 23)],
    }


def make_edge_case_capture(seed: int = 7, size: int = 900) -> dict[str, list]:
    """Generate a few days of posts with many ties, duplicates, and boundary or malformed values."""
    rng = random.Random(seed)
    records = [_random_record(rng) for _ in range(size)]
    records += rng.choices(records, k=size // 10)
    keywords = [
        "asim",
        "ASIM",
        "#asim",
        "ai",
        "%",
        ".",
        "😀",
        "été",
        "${x}",
        "'",
        "a b",
        "",
        None,
    ]
    hashtags = [
        "#Asim",
        "#Asim",
        "#Gale",
        "#tag3",
        "#tag40",
        "#😀z",
        "#ab",
        "#Never",
        None,
    ]
    terms = [("keyword", term) for term in keywords] + [
        ("hashtag", term) for term in hashtags
    ]
    frames = [
        (0, 23),
        (8, 10),
        (8, 10),
        (22, 2),
        (20, 24),
        (9, None),
        (-5, 1),
        (30, 2**31 - 1),
    ]
    sentiments = ["negative", "neutral", "positive", None]
    return {
        "raw_posts": records,
        "dump_lines": _make_dump_lines(rng, records),
        "sentiment_labels": [
            (rng.randrange(-20, 700), rng.choice(sentiments)) for _ in range(450)
        ],
        "stop_words": list(
            enumerate(["The", " the\t", "rt", "drasim", "#STOPPED", "don't"])
        ),
        "stop_words_fr": list(
            enumerate(["le\r", "\r", "ÉTÉ \r", "", "deux mots\r", "LE"])
        ),
        "watch_terms": [(term_id, *term) for term_id, term in enumerate(terms)],
        "time_frames": [(frame_id, *frame) for frame_id, frame in enumerate(frames)],
    }


def _random_record(rng: random.Random) -> dict:
    seconds = rng.choice([0, 8, 9, 10, 23, 24, 33, 47, 48, 100]) * 3600
    seconds += rng.choice([0, 0, 1, 599, 600, 1799, 1800, 3599, rng.randrange(3600)])
    delay = rng.choice([None, 0, 5, 3600, 3600.5, 3601, 200_000])
    return {
        "id": rng.choices([None, 2**62 + 1, rng.randrange(-20, 700)], [1, 1, 20])[0],
        "created_at": _random_time_string(rng, seconds),
        "text": _random_text(rng),
        "lang": rng.choice(["en", "en", "fr", "FR", None]),
        "user_id": rng.choice([None, 1, 1, rng.randrange(60)]),
        "screen_name": rng.choice([None, "", "Ann", "bob", "cy_1", "dee"]),
        "place": rng.choice([None, {"country": rng.choice(_COUNTRIES)}]),
        "geo": rng.choice(
            [None, {"type": "Point", "coordinates": rng.choice(_POINTS)}]
        ),
        "coordinates": rng.choice(
            [None, {"type": None, "coordinates": rng.choice(_POINTS)}]
        ),
        "batch": rng.choices(_BATCHES, [6, 3, 1, 1, 1, 3])[0],
        "received_at": (
            None if delay is None else timestamp_at(seconds + delay).replace(tzinfo=UTC)
        ),
    }


def _random_time_string(rng: random.Random, seconds: int) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(_INVALID_TIMESTAMPS)
    if rng.random() < 0.01:
        return "Wed Dec 31 23:59:59 +0000 1969"
    offset, minutes = rng.choice(
        [("+0000", 0), ("+0000", 0), ("+0530", 330), ("-0030", -30)]
    )
    local_time = timestamp_at(seconds) + timedelta(minutes=minutes)
    weekday = rng.choice([f"{local_time:%a}", "Mon"])
    day = rng.choice([f"{local_time:%d}", local_time.day])
    return f"{weekday} {local_time:%b} {day} {local_time:%H:%M:%S} {offset} {local_time:%Y}"


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.06:
        return rng.choice([None, "", " ", "   "])
    tokens = rng.choices(_PLAIN_TOKENS, k=rng.randrange(6)) + rng.choices(
        _EDGE_CASE_TOKENS, k=2
    )
    tokens += rng.choices(_HASHTAG_GROUPS, k=rng.choice([0, 0, 1, 1, 2]))
    if rng.random() < 0.3:
        tag_index = rng.randrange(60)
        tokens += [f"#tag{tag_index}", f"#tag{tag_index + 1}"]
    rng.shuffle(tokens)
    return (
        rng.choice(["", "", "", "RT @ann: ", " "])
        + " ".join(tokens)
        + rng.choice(["", "  "])
    )


def _make_dump_lines(rng: random.Random, records: list[dict]) -> list[tuple]:
    lines = _NON_POST_LINES * 2 + [
        json.dumps(delete_notice(rng.randrange(90))) for _ in range(60)
    ]
    for record in records:
        fields = {name: record[name] for name in ("id", "created_at", "text", "place")}
        payload = {
            name: value for name, value in fields.items() if value or rng.random() < 0.5
        }
        lines.append(json.dumps(payload, ensure_ascii=rng.random() < 0.5))
    rng.shuffle(lines)
    return [
        (3 * index - 50, rng.choice(_FILES), line) for index, line in enumerate(lines)
    ]
