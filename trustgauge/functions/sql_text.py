"""Literal and identifier quoting for DDL that requires raw SQL: creating schemas, tables and views."""

from __future__ import annotations

import re

_NEEDS_ESCAPE = re.compile(r"[\\'$\x00-\x1f]|[^\S ]")


def quote_text(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def quote_name(*parts: str) -> str:
    """Escape and backtick-quote each part, then join them into a qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
