"""Exact decimal parsing and percentage changes."""

from __future__ import annotations

from tidemark.functions.sql import case_when, matches

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"


def to_decimal(text: str) -> str:
    """Parse published text as decimal(20,4), rounding half away from zero.

    Accepts a sign, an exponent and surrounding spaces. Returns null for thousands separators, `NaN`,
    non-ASCII digits and numbers that overflow the type.
    """
    # Spark's cast fails on extreme exponents, even when the number rounds to zero.
    zero_pattern = rf" *(?:[+-]?(?:0+\.?0*|\.0+)[eE][+-]?\d+|{_NUMBER_PATTERN}[eE]-0*[1-9]\d{{3,}}) *"
    castable_pattern = rf" *{_NUMBER_PATTERN}(?:[eE][+-]?0*\d{{1,3}})? *"
    parsed = case_when(
        [(matches(text, castable_pattern), f"try_cast({text} AS decimal(20,4))")]
    )
    return f"coalesce({parsed}, IF({matches(text, zero_pattern)}, CAST(0 AS decimal(20,4)), NULL))"


def pct_change(value: str, base: str) -> str:
    """Return the percentage change from `base`, dividing by the signed base; null if `base` is 0.

    The subtraction is exact, so a small change in a large value isn't lost before the division.
    """
    return (
        f"try_divide(CAST(({value} - {base}) * 100 AS double), CAST({base} AS double))"
    )


def pct_change_millionths(value: str, base: str) -> str:
    """Return `pct_change` from a positive base in whole millionths, rounded exactly, half away from zero."""
    numerator = f"(abs({value} - {base}) * 200000000 + {base})"
    return f"(({numerator} - {numerator} % ({base} * 2)) / ({base} * IF({value} < {base}, -2, 2)))"
