"""Shared CTEs and helpers for the plans' equivalent DuckDB queries.

``POSTS`` reads the raw_posts table and ``DUMPS`` reads the dump_lines table. Both define:

* ``posts``, with ``row_no``, ``ts`` in UTC, ``local_ts``, ``day_label`` and ``country``;
* ``pieces``, ``tokens``, ``tags``, ``dated_tags``, ``words`` and ``all_words`` (which includes
  empty strings), each with one row per occurrence;
* the watchlist's ``keywords`` and ``watched_tags``.
"""


def stop_key_sql(token_expr: str) -> str:
    return (
        rf"regexp_replace(lower({token_expr}), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    )


def top_k_sql(
    counts_query: str, item_col: str, k: int, per: str = "", by: str = "n"
) -> str:
    """Build a query that returns the top ``k`` rows with their rank, overall or per group."""
    window = f"{'PARTITION BY ' + per if per else ''} ORDER BY {by} DESC, {item_col} NULLS LAST"
    rank_expr = f"(row_number() OVER ({window}))::INT AS rank"
    return f"SELECT *, {rank_expr} FROM ({counts_query}) QUALIFY rank <= {k}"


def slot_counts_sql(slot_expr: str, num_slots: int) -> str:
    """Build an aggregate expression listing row counts for slots 0 to ``num_slots`` - 1."""
    count_expr = "len(list_filter(seen, lambda x: x = slot))"
    return f"list_transform([list({slot_expr})], lambda seen: [{count_expr} FOR slot IN range({num_slots})])[1]"


_FROM_RAW_POSTS = "source AS (SELECT *, place.country AS country FROM raw_posts)"

_FROM_DUMP_LINES = r"""
lines AS MATERIALIZED (
    SELECT *,
           CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{')
                THEN raw_line END AS record,
           string_split(file_path, '/')[-1] AS file_name
    FROM dump_lines),
source AS (
    SELECT line_id, file_path, record,
           coalesce(nullif(regexp_extract(file_name, 'Day[0-9]+'), ''), file_name) AS batch,
           try_cast(record ->> '$.id' AS BIGINT) AS id,
           record ->> '$.text' AS text,
           record ->> '$.created_at' AS created_at,
           record ->> '$.place.country' AS country,
           try_cast(record ->> '$.delete.status.id' AS BIGINT) AS deleted_id
    FROM lines WHERE record IS NOT NULL)"""

_POSTS = r"""
clocks AS (
    SELECT *, regexp_extract(
        created_at,
        '^[A-Za-z]{3} ([A-Z][a-z]{2} \d\d? \d\d:\d\d:\d\d) ([+-](?:(?:0\d|1[0-7])[0-5]\d|1800))'
            || ' (\d{4})$',
        ['clock', 'shift', 'year']) AS written
    FROM source),
posts AS MATERIALIZED (
    SELECT * EXCLUDE (written),
           row_number() OVER () AS row_no,
           try_strptime(written.clock || ' ' || written.year, '%b %d %H:%M:%S %Y') AS local_ts,
           try_cast(written.shift AS INT) AS shift,
           local_ts - to_minutes(shift // 100 * 60 + shift % 100) AS ts,
           upper(strftime(local_ts, '%A %B')) AS day_label
    FROM clocks)"""

_OCCURRENCES = rf"""
split AS (
    SELECT *, unnest(string_split(text, ' ')) AS piece,
           generate_subscripts(string_split(text, ' '), 1) AS piece_no
    FROM posts),
pieces AS (
    SELECT *, {stop_key_sql("piece")} IN (SELECT {stop_key_sql("entry")} FROM stop_words) AS stopped,
           length(regexp_replace(piece, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')) AS units,
           units < 2 OR starts_with(piece, '&') OR contains(piece, '''') AS noise
    FROM split),
tokens AS (SELECT *, piece AS token FROM pieces WHERE NOT stopped AND NOT noise),
tags AS (
    SELECT *, piece AS hashtag FROM pieces
    WHERE NOT stopped AND starts_with(piece, '#') AND units >= 4
      AND NOT contains(piece, 'https://')),
dated_tags AS (SELECT * FROM tags WHERE ts IS NOT NULL),
all_words AS (
    SELECT *, lower(piece) AS word FROM pieces
    WHERE NOT stopped AND NOT starts_with(word, 'http://') AND NOT contains(word, 'https://')
      AND (piece != '' OR text = ''
           OR (trim(text, ' ') != '' AND piece_no < len(string_split(rtrim(text, ' '), ' '))))),
words AS (SELECT * FROM all_words WHERE word != ''),
keywords AS (
    SELECT DISTINCT lower(term) AS keyword FROM watch_terms WHERE kind = 'keyword' AND term != ''),
watched_tags AS (SELECT term FROM watch_terms WHERE kind = 'hashtag')
"""

POSTS = f"WITH RECURSIVE {_FROM_RAW_POSTS}, {_POSTS}, {_OCCURRENCES}"
DUMPS = f"WITH RECURSIVE {_FROM_DUMP_LINES}, {_POSTS}, {_OCCURRENCES}"
