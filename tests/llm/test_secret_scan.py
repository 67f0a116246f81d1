"""Tests for secret scanning. All credentials, usernames and hosts in this file are fake."""

import hashlib
import random
import re

from corpus_support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    documents,
    load_sample_rows,
)
from support import get_data_dir

from cabtrail.llm import queries
from cabtrail.llm.secret_scan import STRONG_KINDS, find_secrets

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUp/Key+" + "Z9" * 14 + "z"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = [
    (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    (re.compile("[0-9a-f]+"), 0, 16),
]


def find_strong_spans(text: str | None, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (match.start(0 if whole_matches else group), index, match.end(group))
        for index, (pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(STRONG_KINDS[index], start, end) for start, index, end in sorted(spans)]


def test_strong_spans_match_regex_reference():
    rng = random.Random(2)
    fragments = [
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "\n\n",
        "\U0001f600",
    ]
    fragments += [
        "é",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "0123456789ab",
        "x",
        "token=",
        "user=",
        "://",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefghijklm",
        "f" * 15,
        "f" * 16,
        "f" * 300_000,
    ]
    texts.append("filler " * 100_000 + f"{FAKE_ACCESS_KEY_ID} " * 3_000)
    rows = [
        *enumerate(texts),
        (None, FAKE_ACCESS_KEY_ID),
        (None, FAKE_ACCESS_KEY_ID),
        (0, f" {FAKE_ACCESS_KEY_ID}"),
    ]
    result_df = find_secrets(documents(rows))
    actual = result_df.select("text", "spans").collect()
    assert len(actual) == len(rows)
    for text, spans in actual:
        assert [
            span[:3] for span in spans if span.kind in STRONG_KINDS
        ] == find_strong_spans(text)
    assert_colliding_columns_preserved(result_df)
    assert_no_python_udfs(result_df)


def test_weak_matches_require_nearby_complementary_match():
    credentials = [("user", "ann"), ("password", "tulip7")]
    expected = {
        "password = tulip7": [],
        "user: ann, see https://db.example.org": [],
        FAKE_SECRET_KEY: [],
        "pwd=tulip7 secret=daisy8": [],
        "user: ann\npassword = tulip7": credentials,
        "user: ann\n \npassword = tulip7": [],
        "[one]\nuser=ann\n[two]\npassword=tulip7": [],
        f"user=ann{' ' * 296}pwd=tulip7": credentials,
        f"user=ann{' ' * 297}pwd=tulip7": [],
        f"\U0001f600 {FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        "db://ann:tulip7@db.example.org:5432/x": [
            *credentials,
            ("endpoint", "db.example.org:5432"),
        ],
        "host=a.test token=madeUpTokenValue": [
            ("endpoint", "a.test"),
            ("assign", "madeUpTokenValue"),
        ],
        "https://a.test/commit/0123456789abcdef": [("hex", "0123456789abcdef")],
    }
    spans_by_text = dict(
        find_secrets(documents(enumerate(expected))).select("text", "spans").collect()
    )
    assert {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in spans_by_text.items()
    } == expected
    links = [
        span.linked_with
        for span in spans_by_text["db://ann:tulip7@db.example.org:5432/x"]
    ]
    assert links == [["password"], ["endpoint", "user"], ["password"]]


def test_empty_input_returns_no_rows():
    assert find_secrets(documents([])).collect() == []


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [
        '\U0001f600 API_KEY = "0123456789abcdef"',
        "user=ann token=madeUpTokenValue",
        None,
    ]
    documents(enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    strong_spans = ["assign:2:29,hex:13:29", "assign:9:31", ""]
    assert [row.spans for row in actual] == [
        strong_spans[0],
        f"user:5:8,{strong_spans[1]}",
        "",
    ]
    digests = [
        hashlib.sha256(serialized.encode()).hexdigest() for serialized in strong_spans
    ]
    assert [row.base_sha256 for row in actual] == digests


def test_sample_data_digests_match_reference(spark):
    rows_by_id = {
        row.doc_id: row
        for row in queries.secret_spans(spark, get_data_dir("sf0.01")).collect()
    }
    for doc in load_sample_rows("sf0.01", "documents"):
        spans, row = (
            find_strong_spans(doc["text"], whole_matches=True),
            rows_by_id[doc["doc_id"]],
        )
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert all(row[f"n_{kind}"] == serialized.count(kind) for kind in STRONG_KINDS)
        assert set(serialized.split(",")) <= {"", *row.spans.split(",")}
    assert sum(row.n_assign for row in rows_by_id.values()) > 0
