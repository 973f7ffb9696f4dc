"""Expressions for observation footnotes."""

from __future__ import annotations

NULL_FOOTNOTES = "CAST(NULL AS array<struct<ref string, text string>>)"


def normalize_footnotes(footnotes: str) -> str:
    """Convert published (code, text) pairs to (ref, text), dropping incomplete ones. Return null if none remain."""
    complete = f"filter({footnotes}, note -> note.code != '' AND note.text != '')"
    renamed = f"transform({complete}, note -> named_struct('ref', note.code, 'text', note.text))"
    return f"IF(size({complete}) > 0, {renamed}, NULL)"


def format_footnotes(footnotes: str) -> str:
    """Format stored footnotes as `ref:text|ref:text`. Return null if there are none."""
    return f"IF(size({footnotes}) > 0, array_join(transform({footnotes}, note -> note.ref || ':' || note.text), '|'), NULL)"


def is_preliminary(footnotes: str) -> str:
    """Check whether the publisher flagged the value as preliminary (footnote P)."""
    return f"coalesce(array_contains({footnotes}.ref, 'P'), false)"
