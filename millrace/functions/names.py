"""Quoting and escaping for SQL identifiers and string literals."""

from collections.abc import Mapping


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape text as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build a select list from a mapping of column names to SQL expressions."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]
