"""Tests for toxicity scoring. The toxic words ("blarf" and words starting with "zorg") are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hedgerow.llm.segments import ExtremeValueLaw, find_maximal_segments
from hedgerow.llm.toxicity import drop_toxic, score_toxicity
from hedgerow.llm.toxicity_training import TrainingSettings, train_toxicity_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_in_id_order, prose

LABEL_SCHEMA = "doc_id long, toxic int"


def abusive(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(2 + n_words // 60):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["Blarf!", f"zorg{prose(rng.random(), 1)}"]),
        )
    return " ".join(words)


def find_reference_segments(scores, start, end):
    """Find the highest-scoring segment by brute force (shortest on ties), then recurse on both sides."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, _, a, b = max(candidates, default=(0, 0, 0, 0))
    return (
        [
            *find_reference_segments(scores, start, a),
            (a, b, total),
            *find_reference_segments(scores, b, end),
        ]
        if total > 0
        else []
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [(abusive if n % 5 == 0 else prose)(n, 20 + n % 300) for n in range(600)]
    # Add near-duplicates of one toxic text. Its benign words must not be learned as toxic.
    texts += [f"{abusive(7, 200)} bystander onlooker {n}" for n in range(300)]
    labels = [(n, int(n % 5 == 0 or n >= 600)) for n in range(900)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (2, 7),
    ]
    return train_toxicity_model(
        documents(spark, texts, toxic=texts),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == find_reference_segments(
        scores, 0, len(scores)
    )


def test_extreme_value_p_values_are_calibrated():
    rng = np.random.default_rng(1)
    scores_per_doc = [2 + rng.exponential(2, rng.poisson(3)) for _ in range(4000)]
    distribution = ExtremeValueLaw.fit(
        np.concatenate(scores_per_doc), 1000 * len(scores_per_doc), floor=2
    )
    p_values = np.array(
        [
            np.exp(-distribution.surprise(scores, 1000).max(initial=0))
            for scores in scores_per_doc
        ]
    )
    assert np.mean(p_values < 0.05) == pytest.approx(0.05, abs=0.015)
    assert distribution.surprise([9], 100) > distribution.surprise(
        [9], 100_000
    ) and np.isfinite(distribution.surprise([1e9], 1))


def test_classifies_unseen_documents(spark, model):
    texts = [
        (abusive if n % 2 else prose)(1000 + n, 10 + 7 * n) for n in range(200)
    ] + ["bystander black blare"]
    predicted = [
        row.predicted
        for row in collect_in_id_order(score_toxicity(documents(spark, texts), model))
    ]
    assert predicted == [n % 2 for n in range(201)]


def test_locates_all_toxic_passages_in_long_text(spark, model):
    text = f"😀 {prose(1, 150_000)} zorgnew and BLARF, {prose(2, 150_000)} blarf zorgzz"
    (row,) = score_toxicity(documents(spark, [text]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "zorgnew and BLARF,",
        "blarf zorgzz",
    ]
    assert row.predicted == 1


def test_handles_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, *["blarf zorgba"] * 2]
    docs = documents(
        spark, texts, doc_id=[None, *range(len(texts) - 1)], score=texts, toxicity=texts
    )
    rows = score_toxicity(docs, model).collect()
    assert all(
        0 < row.score <= 1 and row.predicted == (row.text == "blarf zorgba")
        for row in rows
    )
    assert collect_in_id_order(drop_toxic(docs, model)) == collect_in_id_order(
        docs.filter("NOT text <=> 'blarf zorgba'")
    )
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_duplicate_doc_ids_count_as_one_training_example(spark):
    texts = [f"{prose(n, 30)} {'bystander' * (n < 100)}" for n in range(300)]
    docs = documents(spark, texts, doc_id=[max(n, 99) for n in range(300)])
    labels = spark.createDataFrame(
        [(n, int(n == 99)) for n in range(99, 300)], LABEL_SCHEMA
    )
    assert train_toxicity_model(docs, labels).lexicon.log_odds == {}


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0), (2, 0)]])
def test_model_trained_without_toxic_examples_drops_nothing(spark, labels):
    docs = documents(spark, [None, "blarf", prose(1, 50)])
    model = train_toxicity_model(
        docs,
        spark.createDataFrame(labels, LABEL_SCHEMA),
        TrainingSettings(max_docs_per_class=2),
    )
    assert drop_toxic(docs, model).count() == 3
