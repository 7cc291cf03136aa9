"""Tests for personal data (PII) detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from hedgerow.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_classifier,
    redact_personal_data,
)
from hedgerow.llm.personal_labelers import RULE_KINDS
from hedgerow.llm.spans import summarize_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    prose,
    uses_python_udf,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_digits = "".join(
        str(digit * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        13 <= len(extract_digits(text)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def detect_pii(spark, texts):
    rows = collect_in_id_order(find_personal_data(documents(spark, texts)))
    return [
        [(span.kind, text[span.start : span.end]) for span in row.personal_data]
        for text, row in zip(texts, rows)
    ]


def test_rules_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "1",
        "25",
        "0007",
        "999",
        "4111",
        "1.",
        "2.",
        ".",
        "-",
        " ",
        "+",
        "+1",
        "(",
        "@",
        "a@b",
        ".c",
        "_",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=n % 90)) for n in range(2000)),
    ]
    texts += ["".join(rng.choices("0123456789 -x", k=200)) for _ in range(100)]
    pii_df = find_personal_data(documents(spark, texts, candidates=texts))
    rows = collect_in_id_order(
        pii_df.select("doc_id", *summarize_spans(col("personal_data"), RULE_KINDS))
    )
    for text, row in zip(texts, rows, strict=True):
        expected = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, (pattern, is_valid) in RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        ), text
        assert set(expected) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in RULE_KINDS
        )
    assert all(any(row[f"n_{kind}"] for row in rows) for kind in RULE_KINDS)


def test_classifier_detects_pii_and_ignores_hard_negatives(spark):
    cases = {
        "Please ask Maria Schmidt about it": [("name", "Maria Schmidt")],
        "seen by Dr. Quill Varnish today": [("name", "Quill Varnish")],
        "call (415) 555-0132 now": [("phone", "(415) 555-0132")],
        "or +1 (415) 555-0132 now": [("phone", "+1 (415) 555-0132")],
        "her SSN is 219-09-9999.": [("ssn", "219-09-9999")],
        "pay to GB82 WEST 1234 5698 7654 32 soon": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "born on 1984-03-09 in town": [("birth_date", "1984-03-09")],
        "she lives at 42 Larkspur Lane now": [("address", "42 Larkspur Lane")],
        "write jo [at] example [dot] org": [("email", "jo [at] example [dot] org")],
        "released on 2021-03-09 under the Apache License": [],
        "order 5512849301772210 and isbn 9783161484100": [],
        "the Rolling Hills beyond 12 Angry Men": [],
        prose(1, 500): [],
    }
    assert detect_pii(spark, list(cases)) == list(cases.values())


def test_classifier_learns_context_not_covered_by_labelers(spark):
    positives = [
        f"witness: {name} Smith testified" for name in ("Anna", "John", "Wei")
    ] * 30
    negatives = [f"over {prose(n, 2).title()} hills" for n in range(200)]
    assert detect_pii(spark, ["witness: Quill Varnish testified"])[0] == []
    detections = detect_pii(
        spark, ["witness: Quill Varnish testified", *negatives, *positives]
    )
    assert detections[0] == [("name", "Quill Varnish")]
    # One randomly generated negative happens to contain a name from the given-name list.
    assert [spans for spans in detections[1 : 1 + len(negatives)] if spans] == [
        [("name", "Paul Yovo")]
    ]


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracy = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((50_000, 4)) < accuracy, 1, -1)
        * (rng.random((50_000, 4)) < 0.7)
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True), 0
    ) == pytest.approx(accuracy, abs=0.02)


def test_handles_long_repetitive_texts_and_many_spans(spark):
    texts = [
        "1" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "é a@b.cd " * 20_000,
    ]
    assert [len(spans) for spans in detect_pii(spark, texts)] == [0, 0, 0, 1, 20_000]


def test_redaction_handles_edge_case_rows(spark):
    docs = documents(
        spark,
        ["to a@b.cd.", "to a@b.cd.", "", None],
        doc_id=[1, 1, 2, None],
        votes=[1, 1, None, 3],
    )
    redacted = redact_personal_data(docs, fit_span_classifier(docs.limit(0)))
    assert redacted.columns == docs.columns and not uses_python_udf(redacted)
    assert [row.text for row in collect_in_id_order(redacted)] == [
        "to [REDACTED].",
        "to [REDACTED].",
        "",
        None,
    ]
    assert (
        find_personal_data(docs).count() == 4
        and find_personal_data(docs.limit(0)).collect() == []
    )
