"""Render value lists as SQL text, which takes one JVM call instead of one per value."""

from collections.abc import Iterable


def string_list_sql(values: Iterable[str]) -> str:
    """Return comma-separated SQL string literals, hex-encoded so that no value needs escaping."""
    return ", ".join(f"string(X'{value.encode().hex()}')" for value in sorted(values))


def in_strings_sql(expression: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate for strings, or ``false`` if ``values`` is empty."""
    literals = string_list_sql(values)
    return f"({expression} IN ({literals}))" if literals else "false"


def in_numbers_sql(expression: str, values: Iterable[int]) -> str:
    """Build a SQL ``IN`` predicate for integers, or ``false`` if ``values`` is empty."""
    literals = ", ".join(f"{value:d}L" for value in sorted(values))
    return f"({expression} IN ({literals}))" if literals else "false"
