"""Find and redact credentials, including multi-part credentials that are only sensitive in combination.

Strong matches are always reported. A user name, short password or host is harmless alone, so such a weak match is
reported only if an interval join finds a complementary match nearby in the same scope: a secret for an identifier or
endpoint, or either of those for a secret. A weak secret that overlaps a strong match and extends past its end is
also reported. Everything runs in Spark SQL, and only match offsets are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tidemark.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    case_when,
    exprs,
    evaluate_once,
    over,
    quoted,
)
from tidemark.joins import skew_join
from tidemark.llm.corpus import ROW_KEY, TEXT, keyed
from tidemark.session import materialize_as_table

MAX_LINK_DISTANCE = 300
MASK = "[SECRET]"


class Detector(NamedTuple):
    """Finds leftmost, non-overlapping matches of `pattern` and keeps those that also match the `check` regex.

    `needles` is a substring prefilter: texts containing none of them are skipped, so every match must contain one.
    """

    kind: str
    role: str
    pattern: str
    check: str = ""
    needles: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_SECRET_NAMES = "password|passwd|secret|token|api_?key"


def _make_setting_detector(
    kind: str, role: str, names: str, suffixes: str = "(?!)"
) -> Detector:
    """Build a detector for key-value settings whose key matches one of `names` or ends with one of `suffixes`."""
    value_pattern = (
        r"""(?:(?<=")(?:[^"\\\n]++|\\.)++(?=")|(?<=')[^'\n]++(?=')|[^\s"',;]{3,})"""
    )
    return Detector(
        kind,
        role,
        rf"(?i)(?:(?<![a-z])(?:{names})|{suffixes}){_ASSIGNMENT_PATTERN}{value_pattern}",
        needles=_ASSIGNMENT_OPERATORS,
    )


STRONG_DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i)({_SECRET_NAMES}){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        check=rf"^\w+{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{12}}",
        needles=_ASSIGNMENT_OPERATORS,
    ),
    Detector("access", "identifier", "AKIA[A-Z0-9]{14,}", needles=("AKIA",)),
    Detector("hex", "secret", "[0-9a-f]{16,}"),
)
WEAK_DETECTORS = (
    _make_setting_detector(
        "account",
        "identifier",
        "user(?:_?name|_?id)?|login|uid|(?:client|app|key)_?id|account(?:_?name|_?sid)?",
    ),
    _make_setting_detector(
        "password",
        "secret",
        "pass(?:phrase)?|pwd|(?:access|account|secret)_?key",
        _SECRET_NAMES,
    ),
    _make_setting_detector("host", "endpoint", "host(?:_?name)?|server|endpoint"),
    Detector(
        "url", "endpoint", r"""\b[a-z][a-z0-9+]{1,15}://[^\s/"'<>]+""", needles=("://",)
    ),
    Detector(
        "userinfo", "secret", r"(?<=://)[^\s:/@]+:[^\s/@]+(?=@)", needles=("://",)
    ),
    Detector(
        "key",
        "secret",
        r"(?<![\w+/])[A-Za-z0-9+/]{40}(?![\w+/])",
        check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
)

# A blank line, a `---` separator or a `[section]` header starts a new scope.
_SCOPE_DETECTOR = Detector(
    "scope", "boundary", r"\n[ \t\r]*+(?=\n|---|\[[\w .-]{1,80}\][ \t\r]*\n)"
)
_DETECTORS = (*STRONG_DETECTORS, *WEAK_DETECTORS, _SCOPE_DETECTOR)


def _matches(detector: Detector, condition: str = "true") -> str:
    prefilter = (
        " OR ".join(f"contains(text, {quoted(needle)})" for needle in detector.needles)
        or condition
    )
    return f"IF({prefilter}, regexp_extract_all(text, {quoted(detector.pattern)}, 0), array())"


def _parts(docs: DataFrame) -> DataFrame:
    """Return every candidate match with its `scope`. Offsets are cumulative sums of match and gap lengths."""
    match_columns = ", ".join(
        f"{_matches(detector)} AS {detector.kind}"
        for detector in (*STRONG_DETECTORS, *WEAK_DETECTORS)
    )
    has_weak_match = " OR ".join(
        f"size({detector.kind}) > 0" for detector in WEAK_DETECTORS
    )
    span_exprs = []
    for rank, detector in enumerate(_DETECTORS):
        gaps = (
            f"slice(split(text, {quoted(detector.pattern)}), 1, size({detector.kind}))"
        )
        span = (
            f"struct({rank} AS rank, length(gap) AS gap, length(found) AS size, "
            f"found RLIKE {quoted(detector.check)} AS counts)"
        )
        spans = f"zip_with({detector.kind}, {gaps}, (found, gap) -> {span})"
        span_exprs.append(f"IF(size({detector.kind}) > 0, {spans}, array())")

    def lookup_by_rank(field: str) -> str:
        return case_when(
            (f"rank = {rank}", quoted(getattr(detector, field)))
            for rank, detector in enumerate(_DETECTORS)
        )

    cumulative_window = over(["row_key"], "start, rank", CUMULATIVE_FRAME)
    return (
        docs.selectExpr(f"{ROW_KEY} AS row_key", f"{TEXT} AS text")
        .selectExpr("*", evaluate_once(f"struct({match_columns})"))
        .selectExpr(
            "*",
            evaluate_once(
                f"struct({_matches(_SCOPE_DETECTOR, has_weak_match)} AS scope)"
            ),
        )
        .selectExpr(
            "row_key", f"posexplode(concat({', '.join(span_exprs)})) AS (place, piece)"
        )
        .select("row_key", "place", "piece.*")
        .distinct()
        .selectExpr(
            "*",
            f"sum(gap + size) {over(['row_key', 'rank'], 'place', CUMULATIVE_FRAME)} AS end",
        )
        .filter("counts")
        .selectExpr(
            "row_key",
            "rank",
            f"rank >= {len(STRONG_DETECTORS)} AS weak",
            "end - size AS start",
            "end",
        )
        .selectExpr(
            "*",
            f"{lookup_by_rank('kind')} AS kind",
            f"{lookup_by_rank('role')} AS role",
        )
        .selectExpr(
            "*",
            f"count_if(kind = 'scope') {cumulative_window} AS scope",
            f"max(IF(weak, 0, end)) {cumulative_window} AS reported_to",
        )
        .filter("kind != 'scope' AND NOT (weak AND end <= reported_to)")
        .drop("reported_to")
    )


def find_credentials(
    docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return one row per finding: `row_key`, `kind`, `rank`, `role`, `weak`, `scope`, and `start`/`end` in characters.

    Matches are linked if they are at most `max_distance` characters apart. A weak match contained in a strong one is
    dropped. A quoted value extends to its closing quote. Findings from duplicate rows are deduplicated.
    """
    candidates = materialize_as_table(_parts(docs))

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bins = f"sequence((start - {margin}) DIV {max_distance + 1}, (end + {margin}) DIV {max_distance + 1})"
        return df.selectExpr("*", f"explode({bins}) AS cell")

    overlaps_strong = "one.role = 'secret' AND NOT other.weak AND other.start < one.end AND one.start < other.end"
    # Binned range join: each `cell` is about `max_distance` wide, so it holds few matches however many the document has.
    join_condition = f"""one.row_key = other.row_key AND one.scope = other.scope AND one.cell = other.cell
        AND ((one.role = 'secret') != (other.role = 'secret') OR {overlaps_strong})
        AND other.start <= one.end + {max_distance} AND one.start <= other.end + {max_distance}"""
    linked_weak = (
        explode_bins(candidates.filter("weak"), max_distance)
        .alias("one")
        .join(
            explode_bins(candidates, 0).alias("other"),
            expr(join_condition),
            "left_semi",
        )
        .drop("cell")
        .distinct()
    )
    return candidates.filter("NOT weak").unionByName(linked_weak)


def build_credential_report(
    docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return each row's `doc_id` and `findings`, sorted by start and detector rank. Null and empty texts get `[]`."""
    findings = (
        find_credentials(docs, max_distance)
        .groupBy("row_key")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(start, rank, end, kind, role, weak, scope))) AS findings"
            )
        )
    )
    return skew_join(
        docs.selectExpr(f"{ROW_KEY} AS row_key"), findings, "row_key", "left"
    ).selectExpr("row_key.doc_id", "coalesce(findings, array()) AS findings")


def redact_credentials(
    docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE, mask: str = MASK
) -> DataFrame:
    """Replace each finding with `mask`, keeping all rows and columns. Overlapping or adjacent findings share one mask.

    `n_chars` is recomputed if present. Rows with no findings, including those with null text, are unchanged.
    """
    previous_end = f"max(end) {over(['row_key'], 'start, rank', PRECEDING_ROWS_FRAME)}"
    preceding_gap = "IF(covered >= start, NULL, struct(int(coalesce(covered, 0)) AS start, int(start) AS end))"
    unmasked_spans = (
        find_credentials(docs, max_distance)
        .selectExpr("*", f"{previous_end} AS covered")
        .groupBy("row_key")
        .agg(
            *exprs(
                f"sort_array(collect_list({preceding_gap})) AS between",
                "int(max(end)) AS tail",
            )
        )
    )
    # Slicing a character array keeps this linear, whereas each `substr` would rescan from the start of the text.
    segments = "transform(between, gap -> array_join(slice(letters, gap.start + 1, gap.end - gap.start), ''))"
    masked_text = f"concat_ws({quoted(mask)}, {segments}, substr(whole, tail + 1))"
    redacted = (
        skew_join(keyed(docs), materialize_as_table(unmasked_spans), "row_key", "left")
        .selectExpr("*", "IF(tail IS NULL, NULL, make_valid_utf8(doc.text)) AS whole")
        .selectExpr("*", evaluate_once("struct(split(whole, '') AS letters)"))
        .selectExpr(
            "doc",
            evaluate_once(f"struct(IF(tail IS NULL, NULL, {masked_text}) AS masked)"),
        )
    )
    doc = col("doc").withField("text", expr("coalesce(masked, doc.text)"))
    if length_type := dict(docs.dtypes).get("n_chars"):
        doc = doc.withField(
            "n_chars",
            expr(f"coalesce(CAST(length(masked) AS {length_type}), doc.n_chars)"),
        )
    return redacted.select(doc.alias("doc")).select("doc.*")
