import random
import re

import pytest

from tests.compare import assert_same_rows
from tests.llm.made_up import create_df, edge_case_rows, text, with_conflicting_columns
from tidemark.llm import queries
from tidemark.llm.corpus import read_corpus_table
from tidemark.llm.decontamination import Decontaminator

ITEMS_SCHEMA = "item_id bigint, text string"

# These questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{a} bought {n} {unit} of flour at the market and gave {m} {unit} of it to {b} on the way home. "
    "How much flour did {again} have left after meeting {b}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Alice", b="Bob", again="Alice", n="12", m="3", unit="kg"
)
SHORT = "What is the capital of Zembla?"
CHINESE_QUESTION = "小明在市场上买了五斤面粉回家的路上送给邻居两斤请问他还剩多少"
CASES = {
    "verbatim": (ORIGINAL_QUESTION, (True, False, [1, 6])),
    "upper case": (ORIGINAL_QUESTION.upper(), (True, False, [1, 6])),
    "other spacing": (ORIGINAL_QUESTION.replace(" ", " ,\n "), (True, False, [1, 6])),
    "half of it": (" ".join(ORIGINAL_QUESTION.split()[:16]), (True, False, [1, 6])),
    "a word added": (
        ORIGINAL_QUESTION.replace("the market", "the busy market"),
        (True, False, [1, 6]),
    ),
    "new values": (
        QUESTION_TEMPLATE.format(
            a="Mary Ann",
            b="Émile",
            again="Mary Ann",
            n="1,250.5",
            m="twenty-two",
            unit="pounds",
        ),
        (True, True, [1, 6]),
    ),
    "names swapped": (
        QUESTION_TEMPLATE.format(
            a="Bob", b="Alice", again="Bob", n="7", m="7", unit="g"
        ),
        (True, True, [1, 6]),
    ),
    "a stranger in the question": (
        QUESTION_TEMPLATE.format(
            a="Carol", b="Dan", again="Erin", n="9", m="2", unit="lbs"
        ).replace("Dan?", "Frank?"),
        (False, False, []),
    ),
    "a few words": ("of flour at the market and gave 3 kg", (False, False, [])),
    "a short item": (SHORT, (True, False, [2])),
    "a short item about another place": (
        "What is the capital of New Ruritania? and",
        (True, True, [2]),
    ),
    "part of a short item": ("What is the capital", (False, False, [])),
    "an item of three words": ("yes it is", (True, False, [3])),
    "an item that is half of another": (text(71, 15), (True, False, [7, 8])),
    "a Chinese item inside a sentence": (
        f"他问道{CHINESE_QUESTION}然后走了",
        (True, False, [9]),
    ),
    "an item of little but slots": ("Convert 80 grams to oz", (True, True, [10])),
    "other numbers than an item of numbers alone": ("3 + 4", (False, False, [])),
    "the same eight words twice": (f"{text(70, 8)} {text(70, 8)}", (False, False, [])),
    "eight words each of two items": (
        f"{text(70, 8)} of flour at the market and gave 3",
        (False, False, []),
    ),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        ORIGINAL_QUESTION,
        SHORT,
        "Yes it is",
        None,
        "",
        ORIGINAL_QUESTION,
        f"{text(70, 15)} {text(71, 15)}",
        text(71, 15),
        CHINESE_QUESTION,
    ]
    return create_df(
        spark, enumerate([*items, "Convert 5 km to miles", "12 + 7"], 1), ITEMS_SCHEMA
    )


@pytest.fixture(scope="module")
def report(spark, benchmark):
    rows = [
        (doc_id, f"{text(doc_id, 30)} {case} {text(doc_id + 99, 30)}")
        for doc_id, (case, _) in enumerate(CASES.values())
    ]
    return dict(
        zip(
            CASES,
            Decontaminator()
            .report(create_df(spark, rows), benchmark)
            .orderBy("doc_id")
            .collect(),
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_contamination_flags_and_item_ids(report, name):
    assert (
        report[name].contaminated,
        report[name].reparameterised,
        report[name].item_ids,
    ) == CASES[name][1]


def test_passages_use_character_offsets(report):
    start = len(text(0, 30)) + 1
    assert report["verbatim"].passages == [(start, start + len(ORIGINAL_QUESTION) - 1)]


def test_query_matches_substring_search(spark, data_dir):
    def normalize(raw_text):
        return " ".join(re.findall(r"\w+", raw_text.casefold()))

    items = [
        (item.item_id, normalize(item.text))
        for item in read_corpus_table(spark, data_dir, "benchmark").collect()
    ]
    docs = [
        (doc.doc_id, normalize(doc.text))
        for doc in read_corpus_table(spark, data_dir, "documents").collect()
    ]
    expected = [
        (doc_id, [item_id for item_id, item in items if item in doc_text])
        for doc_id, doc_text in docs
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_same_rows(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "item_ids").collect(),
        expected,
    )


def test_reparameterised_items_match_regex_search(spark):
    rng = random.Random(4)
    names = ["Ann", "Bo Li", "Cy", "Dee", "Eve"]
    templates = [
        f"{{0}} {text(n, 4)} {{2}} kg {text(n + 50, 3)} {{1}} {text(n + 99, 3)} {{0}}"
        for n in range(20)
    ]
    items = [
        (n, template.format("Max", "Zoe", 7)) for n, template in enumerate(templates)
    ]
    patterns = [
        re.compile(template.format(*[r"[A-Z]\w+( [A-Z]\w+)?"] * 2, r"\d+"))
        for template in templates
    ]
    rows = []
    for doc_id in range(200):
        variants = [
            template.format(*rng.sample(names, 2), rng.randrange(99)).split()
            for template in rng.sample(templates, 2)
        ]
        rows.append(
            (
                doc_id,
                " or ".join(
                    " ".join(words[: rng.choice([9, None])]) for words in variants
                ),
            )
        )
    expected = [
        (doc_id, [n for n, pattern in enumerate(patterns) if pattern.search(doc_text)])
        for doc_id, doc_text in rows
    ]
    actual = Decontaminator().report(
        create_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(actual.select("doc_id", "item_ids").collect(), expected)


def test_detects_all_items_with_common_prefix(spark):
    items = [(item_id, f"{text(0, 10)} {text(item_id, 5)}") for item_id in range(1, 60)]
    docs = create_df(spark, [*items, (60, text(0, 10))])
    assert Decontaminator().keep_clean(
        docs, create_df(spark, items, ITEMS_SCHEMA)
    ).collect() == [(60, text(0, 10))]


def test_handles_edge_case_rows(spark, benchmark):
    contaminated_rows = [
        (907, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (1, f"{text(1, 50_000)} {ORIGINAL_QUESTION}"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, edge_case_rows() + contaminated_rows)
    )
    expected = [(doc_id, False) for doc_id, _ in edge_case_rows()] + [
        (doc_id, True) for doc_id, _ in contaminated_rows
    ]
    assert_same_rows(
        Decontaminator()
        .report(docs, benchmark)
        .select("doc_id", "contaminated")
        .collect(),
        expected,
    )

    clean_df = Decontaminator().keep_clean(
        docs,
        with_conflicting_columns(
            create_df(spark, [(None, ORIGINAL_QUESTION)], ITEMS_SCHEMA)
        ),
    )
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(clean_df.select("doc_id", "text").collect(), edge_case_rows())


def test_handles_empty_input(spark, benchmark):
    assert Decontaminator().report(create_df(spark, []), benchmark).collect() == []
    empty_benchmark_report = Decontaminator().report(
        create_df(spark, [(1, ORIGINAL_QUESTION)]), create_df(spark, [], ITEMS_SCHEMA)
    )
    assert empty_benchmark_report.collect() == [(1, False, False, [], [])]
