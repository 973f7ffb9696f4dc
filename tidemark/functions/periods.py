"""Parse publishers' period labels into dates. Every function returns null for an invalid label."""

from __future__ import annotations

from tidemark.functions.sql import case_when, matches

_YEAR_PATTERN = r"(?!0000)\d{4}"
_MONTH_NAMES = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"


def _parse_month_start(label: str, pattern: str, month: str) -> str:
    return f"IF({matches(label, _YEAR_PATTERN + pattern)}, make_date(CAST(left({label}, 4) AS int), {month}, 1), NULL)"


def parse_iso_date(label: str) -> str:
    """Parse `2024-02-10` or `2024-2-10` as a date."""
    is_well_formed = matches(label, _YEAR_PATTERN + r"-\d{1,2}-\d{1,2}")
    return f"IF({is_well_formed}, try_cast({label} AS date), NULL)"


def parse_numeric_month(label: str) -> str:
    """Parse `2024M02` or `2024M2` as the first day of the month."""
    return _parse_month_start(
        label, "M(?:0?[1-9]|1[0-2])", f"CAST(substr({label}, 6) AS int)"
    )


def parse_named_month(label: str) -> str:
    """Parse `2024 FEB` (case-insensitive) as the first day of the month."""
    month = f"nullif(find_in_set(upper(right({label}, 3)), '{_MONTH_NAMES}'), 0)"
    return _parse_month_start(label, r"\s+[A-Za-z]{3}", month)


def parse_quarter_first_month(label: str) -> str:
    """Parse `2024 Q1` as the first day of the quarter (2024-01-01)."""
    return _parse_month_start(
        label, r"\s+Q[1-4]", f"CAST(right({label}, 1) AS int) * 3 - 2"
    )


def parse_quarter_last_month(label: str) -> str:
    """Parse `2024Q1` as the first day of the quarter's last month (2024-03-01)."""
    return _parse_month_start(label, "Q[1-4]", f"CAST(right({label}, 1) AS int) * 3")


def parse_year(label: str) -> str:
    """Parse `2024` as the first day of the year (2024-01-01)."""
    return _parse_month_start(label, "", "1")


def parse_file_period(label: str, frequency: str) -> str:
    """Parse a CSV or workbook period label of the given frequency as the period's start date."""
    return case_when(
        [
            (f"{frequency} = 'monthly'", parse_named_month(label)),
            (f"{frequency} = 'quarterly'", parse_quarter_first_month(label)),
            (f"{frequency} = 'annual'", parse_year(label)),
        ]
    )


def infer_file_period(label: str) -> str:
    """Parse a label like `parse_file_period`, inferring the frequency from its format."""
    return f"coalesce({parse_named_month(label)}, {parse_quarter_first_month(label)}, {parse_year(label)})"
