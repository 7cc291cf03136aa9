"""Tests for secret scanning and redaction. All credentials are synthetic."""

import base64
import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from hedgerow.llm.secret_scan import (
    RULE_KINDS,
    find_secrets,
    generate_training_samples,
    redact_secrets,
    train_markov_scorer,
)
from hedgerow.llm.spans import summarize_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    prose,
    uses_python_udf,
)

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
IDENTIFIERS = """
    getElementsByTagName AbstractSingletonProxyFactoryBean MAX_CONCURRENT_CONNECTIONS internationalization
    ssl_certificate_verification usr/local/share/applications state-of-the-art-performance XMLHttpRequestUpload
    Donaudampfschifffahrtsgesellschaft quarterly_report_2023_final NullPointerException read_parquet_metadata_v2
    -------------------------------- aaaaaaaaaaaaaaaaaaaaaaaa 1234567890123456 2024-01-15/2024-02-15
""".split()


def find_rule_spans(text):
    return sorted(
        (match.start(), RULE_KINDS.index(kind), f"{kind}:{match.start()}:{match.end()}")
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )


@pytest.fixture(scope="module")
def scorer(spark):
    return train_markov_scorer(
        generate_training_samples(
            documents(spark, [None, *(prose(n, 300) for n in range(50))])
        )
    )


def test_rules_match_brute_force(spark, scorer):
    rng = random.Random(1)
    fragments = [
        "Token",
        "API_key",
        "apikey",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "0" * 11,
        "9f" * 9,
        "Z",
        "é😀",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n % 60)) for n in range(600)),
    ]
    texts += ["f" * 300_000, "😀 token=abcdefgh " * 30_000]
    secrets_df = find_secrets(documents(spark, texts, secrets=texts), scorer)
    assert not uses_python_udf(secrets_df)
    rows = collect_in_id_order(
        secrets_df.select("doc_id", *summarize_spans(col("secrets"), RULE_KINDS))
    )
    for text, row in zip(texts, rows, strict=True):
        expected = [span for *_, span in find_rule_spans(text or "")]
        assert [
            span for span in row.spans.split(",") if span.startswith(RULE_KINDS)
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in RULE_KINDS
        )


def test_scorer_distinguishes_unseen_keys_from_identifiers(spark, scorer):
    rng = random.Random(2)
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(100)]
    keys += [
        "tok_" + "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(100)
    ]
    keys += [rng.randbytes(20).hex().upper() for _ in range(100)]
    rows = collect_in_id_order(
        find_secrets(
            documents(spark, [f"é {token} ok" for token in IDENTIFIERS + keys]), scorer
        )
    )
    assert [row.text for row in rows[: len(IDENTIFIERS)] if row.secrets] == []
    detected = [
        [tuple(span) for span in row.secrets]
        == [("random", 2, len(row.text) - 3, False)]
        for row in rows
    ]
    assert sum(detected) >= 0.97 * len(keys)


def test_redaction_preserves_rows_and_removes_all_secrets(spark, scorer):
    secret_text = 'a token = "0123456789abcdef0123456789abcdef" b'
    docs = documents(
        spark,
        [secret_text, secret_text, "clean", None],
        doc_id=[1, 1, 2, None],
        secrets=[1, 2, 3, None],
    )
    redacted = redact_secrets(docs, scorer)
    assert redacted.columns == docs.columns
    assert [row.text for row in collect_in_id_order(redacted)] == [
        *['a [REDACTED]" b'] * 2,
        "clean",
        None,
    ]
    assert find_secrets(redacted, scorer).filter("size(secrets) > 0").count() == 0
    assert redact_secrets(docs.limit(0), scorer).collect() == []


def test_single_class_training_data_yields_zero_log_ratios(spark):
    samples = spark.createDataFrame(
        [("abc", False), (None, True), ("xyz", None)], "text string, is_secret boolean"
    )
    assert set(train_markov_scorer(samples).log_ratios) == {0}
