"""Tokenization and token classification rules.

Text is split on the space U+0020 only: tabs, line breaks and punctuation stay inside tokens.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    contains,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    startswith,
    when,
)

# Minimum token and hashtag lengths (including the '#'), in UTF-16 code units.
MIN_TOKEN_UNITS = 2
MIN_HASHTAG_UNITS = 4

# Control characters and the space, U+0000 through U+0020.
_TRIM_CHARS_SQL = f"string(X'{bytes(range(0x21)).hex()}')"


def split_tokens(text: Column | str) -> Column:
    """Split text on spaces, preserving case and empty tokens."""
    return split(text, " ")


def split_lowercase_tokens(text: Column | str) -> Column:
    """Lowercase and split text, dropping trailing empty tokens. Empty text yields ``[""]``."""
    trimmed = rtrim(text)
    has_tokens = (trimmed != "") | (octet_length(text) == 0)
    return when(has_tokens, split_tokens(lower(trimmed))).otherwise(array())


def stop_key_sql(piece: str) -> str:
    """Build SQL that normalizes a token for stop list lookups by trimming and lowercasing it.

    Trimming by a set of characters is slow, so it is applied only to the few tokens that need it.
    """
    needs_trim = f"{piece} < '!' OR substring({piece}, -1) < '!'"
    return f"lower(IF({needs_trim}, btrim({piece}, {_TRIM_CHARS_SQL}), {piece}))"


def has_utf16_units(piece: Column | str, min_units: int) -> Column:
    """Check for at least ``min_units`` UTF-16 code units. Characters above U+FFFF count as two."""
    expanded = regexp_replace(piece, r"[\x{10000}-\x{10FFFF}]", "..")
    return (length(piece) >= min_units) | (length(expanded) >= min_units)


def is_short(piece: Column | str) -> Column:
    return ~has_utf16_units(piece, MIN_TOKEN_UNITS)


def is_html_entity(piece: Column | str) -> Column:
    """Check whether a token looks like an HTML entity, such as ``&amp;``."""
    return startswith(piece, lit("&"))


def has_apostrophe(piece: Column | str) -> Column:
    return contains(piece, lit("'"))


def is_noise(piece: Column | str) -> Column:
    """Check whether a token should be excluded from token rankings."""
    return is_html_entity(piece) | has_apostrophe(piece) | is_short(piece)


def is_link(piece: Column | str) -> Column:
    """Check whether a token starts with ``http://`` or contains ``https://`` anywhere."""
    return startswith(piece, lit("http://")) | contains(piece, lit("https://"))


def has_hashtag_prefix(piece: Column | str) -> Column:
    return startswith(piece, lit("#"))


def is_hashtag(piece: Column | str) -> Column:
    """Check whether a token starts with '#', meets the minimum length and contains no link."""
    return (
        has_hashtag_prefix(piece)
        & has_utf16_units(piece, MIN_HASHTAG_UNITS)
        & ~is_link(piece)
    )


def is_mention(piece: Column | str) -> Column:
    return startswith(piece, lit("@"))


def is_word(piece: Column | str) -> Column:
    """Check whether a lowercased token is neither empty nor a link."""
    return (octet_length(piece) > 0) & ~is_link(piece)


def is_repost(text: Column | str) -> Column:
    return startswith(text, lit("RT @"))


def hashtag_stem(hashtag: Column | str) -> Column:
    """Lowercase a hashtag and truncate it after its leading letters, marks, digits and '_'.

    If any other character directly follows the '#', the whole hashtag is the stem.
    """
    return lower(regexp_extract(hashtag, r"(?s)\A#([\p{L}\p{M}\p{Nd}_]+|.*)", 0))


def mentioned_handle(piece: Column | str) -> Column:
    """Extract the lowercased handle after a leading '@', or an empty string if there is none."""
    return lower(regexp_extract(piece, r"\A@([A-Za-z0-9_]+)", 1))
