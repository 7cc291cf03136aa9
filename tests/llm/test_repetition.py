import random
import re
from collections import Counter

import pytest

from hedgerow.llm.repetition import RepetitionRules, evaluate_repetition
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_in_id_order, prose

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_words(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def compute_reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    seen = set()
    repeated_lines = []
    for line in text.split("\n"):
        if line in seen and WORD_PATTERN.search(line):
            repeated_lines.append(line)
        seen.add(line)
    n_chars = sum(map(len, words))
    return {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(repeated_lines),
        "n_repeat_words": len(repeated_words(words, 3)),
        "line_coverage": len("".join(WORD_PATTERN.findall(" ".join(repeated_lines))))
        / max(n_chars, 1),
        **{
            f"coverage_{n}": sum(len(words[i]) for i in repeated_words(words, n))
            / max(n_chars, 1)
            for n in (4, 10)
        },
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "é😀 ", "\n", "#", "\r", "\t"], k=n))
        for n in range(0, 900, 9)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *random_texts[:20],
        "a a a a",
        prose(1, 200_000) + f"\n{prose(2, 100_000)}" * 2,
    ]
    for text, row in zip(
        texts,
        collect_in_id_order(evaluate_repetition(documents(spark, texts))),
        strict=True,
    ):
        expected = compute_reference_metrics(text or "")
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_reports_failed_rules_by_name(spark):
    unique_words = [f"w{n:03}" for n in range(100)]
    cases = {
        " ".join(unique_words[:50]): [],
        " ".join(unique_words[:49]): ["too_short"],
        "\n".join(unique_words[:80] + unique_words[:20][::-1]): [],
        "\n".join(unique_words[:79] + unique_words[:21][::-1]): ["repeated_lines"],
        " ".join(unique_words[:89] + unique_words[:11]): ["repeated_10grams"],
        " ".join(f"a b c {word}" for word in unique_words): ["repeated_words"],
    }
    rows = collect_in_id_order(evaluate_repetition(documents(spark, list(cases))))
    assert [row.failed_rules for row in rows] == list(cases.values())
    assert [row.kept for row in rows] == [
        not failed_rules for failed_rules in cases.values()
    ]
    assert [row.base_failed for row in rows] == [False, True, False, False, False, True]


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    docs = documents(
        spark,
        ["a b", None],
        doc_id=[1, None],
        N_WORDS=["x", None],
        kept=[1, 2],
        **{"a.`b": [3, 4]},
    )
    rows = collect_in_id_order(evaluate_repetition(docs, RepetitionRules(min_words=1)))
    assert [(row.n_words, row.kept, row["a.`b"]) for row in rows] == [
        (2, True, 3),
        (0, False, 4),
    ]


def test_handles_empty_input(spark):
    assert evaluate_repetition(documents(spark, [])).collect() == []
