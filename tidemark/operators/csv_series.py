"""Parse single-series CSV downloads, which contain a preamble followed by mixed annual, quarterly and monthly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.periods import parse_file_period
from tidemark.functions.sql import case_when, matches, quoted, trim_whitespace
from tidemark.joins import skew_join
from tidemark.operators.points import parse_points

PREAMBLE_LINES = 8

# Regex for the period format of each frequency.
PERIOD_PATTERNS = {
    "monthly": r"\d{4}\s+[A-Z]{3}",
    "quarterly": r"\d{4}\s+Q[1-4]",
    "annual": r"\d{4}",
}

# Parse with a regex because Spark's CSV reader accepts lines with an unterminated quote, yielding truncated numbers.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _unquote(field: str) -> str:
    return f"""IF(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def scan_lines(files: DataFrame) -> DataFrame:
    """Explode `content` into one row per line after the preamble: `pos` (1-based), `line`, `raw_period`, `raw_value`.

    The last two are null unless the line has exactly two fields. A file with no data lines yields one null row.
    """
    lines = "split(make_valid_utf8(CAST(content AS string)), '\\r?\\n')"
    data_lines = f"slice({lines}, {PREAMBLE_LINES + 1}, length(content))"
    first_field_pattern = quoted(rf"^({_FIELD_PATTERN}),{_FIELD_PATTERN}\z")
    return (
        files.selectExpr(
            "* EXCEPT (content)", f"posexplode_outer({data_lines}) AS (place, line)"
        )
        .selectExpr(
            "*", f"get(regexp_extract_all(line, {first_field_pattern}), 0) AS field"
        )
        .selectExpr(
            "* EXCEPT (place, field)",
            f"place + {PREAMBLE_LINES + 1} AS pos",
            f"{_unquote('field')} AS raw_period",
            f"{_unquote('substr(line, length(field) + 2)')} AS raw_value",
        )
    )


def parse_csv(
    vintages: DataFrame, files: DataFrame, keep_absent: bool = True
) -> DataFrame:
    """Parse registered CSV files into data points. Lines not at the indicator's frequency are marked `filtered`.

    Files are joined to their vintages before being exploded, so individual lines are never shuffled. If
    `keep_absent` is true, a vintage with no match in `files` yields one empty row.
    """
    frequency = f"lower({trim_whitespace('frequency')})"
    matches_frequency = case_when(
        (f"{frequency} = '{name}'", matches("raw_period", pattern))
        for name, pattern in PERIOD_PATTERNS.items()
    )
    exclusion_rules = [
        ("line = ''", "filtered"),
        ("raw_period IS NULL", "broken_line"),
        (f"({matches_frequency}) IS NOT TRUE", "filtered"),
        ("raw_value = ''", "missing"),
    ]
    # Compressed text can look small enough to broadcast. Force a sort-merge join so tasks are sized by shuffle bytes.
    contents = files.select("file_path", "content").hint("merge")
    lines = scan_lines(
        skew_join(vintages, contents, "file_path", "left" if keep_absent else "inner")
    ).selectExpr(
        "* EXCEPT (raw_value)",
        "CAST(NULL AS string) AS failure",
        "coalesce(raw_value, line) AS raw_value",
    )
    return parse_points(
        lines,
        vintages.columns,
        parse_file_period("raw_period", frequency),
        exclusion_rules,
    )
