# All credentials in this file are synthetic test data.
import random
import re
from hashlib import sha256

from lurelake.llm import queries
from lurelake.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    make_documents_df,
    sorted_rows,
    random_text,
    with_conflicting_columns,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_TOKEN = "madeUp0Token/" * 3 + "Z"
SECRET_KINDS = ["assign", "access", "hex"]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def expected_secret_spans(text):
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 12
    ]
    for kind_index, pattern, min_length in (
        (1, "AKIA[A-Z0-9]+", 18),
        (2, "[0-9a-f]+", 16),
    ):
        matches = re.finditer(pattern, text)
        spans += [
            (m.start(), kind_index, m.end()) for m in matches if len(m[0]) >= min_length
        ]
    return [
        (SECRET_KINDS[kind_index], start, end)
        for start, kind_index, end in sorted(spans)
    ]


def test_strong_spans_match_reference_regexes(spark):
    fragments = [
        "Token",
        "secret",
        "API_key",
        "ſecret",
        "=",
        ": ",
        '"',
        "AKIA",
        "0123abcd",
        "01234567",
    ]
    fragments += ["ABCDEFG", " ", "🙂", "\n\n", "é"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += [None, "", "token=secret: abcdefghijklmnop"]
    texts += ["a" * 200_000, f"{random_text(1, 50_000)} {FAKE_ACCESS_KEY}"]
    rows = [
        *enumerate(texts),
        (None, FAKE_ACCESS_KEY),
        (1, FAKE_ACCESS_KEY),
        (1, FAKE_ACCESS_KEY),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "spans", "matches"
    )
    actual = find_secrets(docs_df).collect()
    strong_spans = [
        (doc_id, [span[:3] for span in spans if not span.is_weak])
        for doc_id, spans in actual
    ]
    expected = [(doc_id, expected_secret_spans(text or "")) for doc_id, text in rows]
    assert sum(len(spans) for _, spans in expected) > 300
    assert sorted_rows(strong_spans) == sorted_rows(expected)


def test_weak_matches_require_complementary_match_in_same_block(spark):
    filler_lines = "retries = 3\n" * 1000
    cases = {
        "pwd=hunter2": [],
        "user=ann host=db.example": [],
        f"just {FAKE_TOKEN} and pwd=hunter2": [],
        "🙂 user=ann\npwd=hunter2": ["user=ann", "pwd=hunter2"],
        "user=ann\n\npwd=hunter2": [],
        "user=ann\n[other]\npwd=hunter2": [],
        "user=ann" + " " * 200 + "pwd=hunter2": ["user=ann", "pwd=hunter2"],
        "user=ann" + " " * 201 + "pwd=hunter2": ["user=ann", "pwd=hunter2"],
        f"[db]\npwd=hunter2\n{filler_lines}host=db.example": [
            "pwd=hunter2",
            "host=db.example",
        ],
        f"[db]\npwd=hunter2\n{filler_lines}[other]\nhost=db.example": [],
        f"{FAKE_ACCESS_KEY} {FAKE_TOKEN}": [FAKE_ACCESS_KEY, FAKE_TOKEN],
        "10.0.0.1:5432 password=notreal.notreal": [
            "10.0.0.1:5432",
            "password=notreal.notreal",
        ],
        "db://ann:hunter2@db.example": [
            "db://ann:hunter2@db.example",
            "://ann:hunter2@",
        ],
    }
    texts = list(cases)
    actual = find_secrets(make_documents_df(spark, enumerate(texts))).collect()
    assert {
        texts[doc_id]: [texts[doc_id][s.start : s.end] for s in spans]
        for doc_id, spans in actual
    } == cases


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_regexes(spark, sample_dir, sample):
    texts = dict(sample("documents", "doc_id", "text"))
    actual = queries.secret_scan(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        spans = expected_secret_spans(texts[row.doc_id] or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in SECRET_KINDS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
