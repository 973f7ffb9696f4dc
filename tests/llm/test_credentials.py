"""Tests for credential detection and redaction. All credentials in this file are fake and grant no access."""

import hashlib
import random
import re

import pytest

from tests.compare import assert_same_rows
from tests.llm.made_up import create_df, edge_case_rows, with_conflicting_columns
from tidemark.llm import queries
from tidemark.llm.corpus import read_corpus_table
from tidemark.llm.credentials import build_credential_report, redact_credentials

ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
SECRET_KEY = "MadeUp/0" * 5
LINKING_CASES = {
    "a lone password": ("password = hunter2", []),
    "a user and a host": ("user=ann host=db.example.com", []),
    "all three": (
        "host=db.example.com user=ann pwd=hunter2",
        ["host", "account", "password"],
    ),
    "an identifier with its key": (
        f"{ACCESS_KEY_ID} and then\n{SECRET_KEY}",
        ["access", "key"],
    ),
    "a lone key": (SECRET_KEY, []),
    "another paragraph": (f"{ACCESS_KEY_ID}\n \n{SECRET_KEY}", ["access"]),
    "another section": ("[one]\nuser=ann\n[two]\npwd=hunter2", []),
    "just in reach": (f"user=ann{' ' * 300}pwd=hunter2", ["account", "password"]),
    "out of reach": (f"user=ann{' ' * 301}pwd=hunter2", []),
    "an address with a login": (
        "see postgres://ann:hunter2@db.example.com:5432/shop",
        ["url", "userinfo"],
    ),
    "a plain address": ("see https://example.com/a", []),
    "a strong secret and its user": (
        "login: ann, token='madeup-madeup-1'",
        ["account", "assign"],
    ),
}


def reference_strong_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m.start(), 0, m.end())
        for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 18
    ]
    matches += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 16
    ]
    return [
        (("assign", "access", "hex")[kind_index], start, end)
        for start, kind_index, end in sorted(matches)
    ]


def collect_strong_findings(docs):
    for doc_id, findings in build_credential_report(docs).collect():
        yield doc_id, [
            (span.kind, span.start, span.end) for span in findings if not span.weak
        ]


def test_query_matches_regex_reference(spark, data_dir):
    expected = []
    for doc in read_corpus_table(spark, data_dir, "documents").collect():
        spans = reference_strong_spans(doc.text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc.doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert_same_rows(queries.credential_spans(spark, data_dir).collect(), expected)


def test_fuzzed_and_edge_case_rows_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "SeCrEt",
        "api_key",
        "ſecret",
        *"=:= '\"\n😀",
        "AKIA",
        "ABCDEFG",
        "abcdef01",
        "uid",
        "://",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(800)
    ] + edge_case_rows()
    rows.append((1000, "é 0123456789abcdef user=ann " * 5000))
    expected = [(doc_id, reference_strong_spans(text)) for doc_id, text in rows]
    assert_same_rows(
        collect_strong_findings(with_conflicting_columns(create_df(spark, rows))),
        expected,
    )


@pytest.fixture(scope="module")
def linked(spark):
    report = build_credential_report(
        create_df(spark, enumerate(text for text, _ in LINKING_CASES.values()))
    )
    return dict(zip(LINKING_CASES, report.orderBy("doc_id").collect()))


@pytest.mark.parametrize("name", LINKING_CASES)
def test_weak_candidates_require_complementary_match(linked, name):
    assert [span.kind for span in linked[name].findings] == LINKING_CASES[name][1]


def test_linking_matches_brute_force(spark):
    rng, rows, expected = random.Random(1), [], []
    kind_by_setting = {
        "user=ann": "account",
        "pwd=hunter2": "password",
        "host=db.example": "host",
    }
    for doc_id in range(300):
        doc_text, candidates = "", []
        for setting in rng.choices(list(kind_by_setting), k=8):
            candidates.append(
                (
                    kind_by_setting[setting],
                    len(doc_text),
                    len(doc_text) + len(setting),
                    doc_text.count("\n\n"),
                )
            )
            doc_text += setting + rng.choice(
                [" ", "\n", "\n\n", " é" * 70 + " ", " " * 300, " " * 301]
            )
        linked_spans = [
            (kind, start, end)
            for kind, start, end, scope in candidates
            if any(
                (kind == "password") != (other_kind == "password")
                and scope == other_scope
                and max(other_start - end, start - other_end) <= 300
                for other_kind, other_start, other_end, other_scope in candidates
            )
        ]
        rows.append((doc_id, doc_text))
        expected.append((doc_id, linked_spans))
    actual = build_credential_report(create_df(spark, rows)).collect()
    assert_same_rows(
        [
            (doc_id, [(span.kind, span.start, span.end) for span in findings])
            for doc_id, findings in actual
        ],
        expected,
    )


def test_redaction_masks_only_findings(spark):
    redactions = {
        f'😀 token = "{"0a" * 20}" and {ACCESS_KEY_ID}.': '😀 [SECRET]" and [SECRET].',
        "user=ann pwd=hunter2": "[SECRET] [SECRET]",
        "password=madeupmadeup!tail#77 next": "[SECRET] next",
        "myToken: 'madeupmadeup and more' next": "my[SECRET]' next",
        'user=ann password="made up \\" words here" next': '[SECRET] [SECRET]" next',
        f"{ACCESS_KEY_ID}{'f' * 16}": "[SECRET]",
    }
    rows = edge_case_rows() + [
        (doc_id, text) for doc_id in (907, None, None) for text in redactions
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows).selectExpr("*", "-1L AS n_chars")
    )
    redacted = redact_credentials(docs)
    assert redacted.dtypes == docs.dtypes
    expected = [
        (
            doc_id,
            redactions.get(text, text),
            len(redactions[text]) if text in redactions else -1,
        )
        for doc_id, text in rows
    ]
    assert_same_rows(redacted.select("doc_id", "text", "n_chars").collect(), expected)


def test_handles_empty_input(spark):
    assert (
        build_credential_report(create_df(spark, [])).collect()
        == redact_credentials(create_df(spark, [])).collect()
        == []
    )
