"""Toxicity scoring: find maximal-scoring passages by token log-odds and test them against an extreme-value distribution.

A mean over the text would dilute an abusive paragraph in a long clean document, and a plain maximum would flag long
documents for chance matches. Each passage is therefore compared with the best score expected in clean text of the same
length.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hedgerow.llm.batches import with_kernel_columns
from hedgerow.llm.expressions import WORD, normalize_text
from hedgerow.llm.lexicon import Lexicon
from hedgerow.llm.segments import ExtremeValueLaw
from hedgerow.llm.tables import unique_column_name


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by `toxicity_training.train_toxicity_model`.

    A text's evidence is the total surprisal of its passages. Its score is a logistic function of ``log(1 + evidence)``.
    """

    lexicon: Lexicon
    clean_law: ExtremeValueLaw
    intercept: float
    slope: float

    def assess(
        self, texts: pa.Array, significance: float = 0.05
    ) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's score and its significant passages as (start, end, log-odds, p-value) tuples."""
        n_words, segments = self.lexicon.passages(texts)
        evidence = np.zeros(len(texts))
        passages = [[] for _ in segments]
        for doc_idx in (i for i, doc_segments in enumerate(segments) if doc_segments):
            surprisal = self.clean_law.surprise(
                [score for _, _, score in segments[doc_idx]], n_words[doc_idx]
            )
            evidence[doc_idx], p_values = surprisal.sum(), np.exp(-surprisal)
            if p_values.min() < significance:
                word_spans = [
                    word.span() for word in re.finditer(WORD, texts[doc_idx].as_py())
                ]
                passages[doc_idx] = [
                    (word_spans[start][0], word_spans[end - 1][1], score, p_value)
                    for (start, end, score), p_value in zip(segments[doc_idx], p_values)
                    if p_value < significance
                ]
        return logistic(self.intercept + self.slope * np.log1p(evidence)), passages


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Append ``score``, ``predicted`` and ``passages`` for each full ``text``, replacing any columns of those names.

    The score is between 0 and 1 and depends only on the text. ``predicted`` is 1 if the score is at least ``threshold``.
    ``passages`` lists all passages with a p-value below 0.05, as code point offsets, end exclusive.

    Null or empty text is scored with zero evidence. Rows are scored independently without a shuffle, so duplicate rows
    are preserved, other columns may be null, and empty input gives empty output.
    """
    schema = "score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"
    scored_df = with_kernel_columns(docs, normalize_text(), model.assess, schema)
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows for which `score_toxicity` predicts 0, with their columns unchanged."""
    score_col = unique_column_name(docs, "toxicity")
    scored_df = with_kernel_columns(
        docs,
        normalize_text(),
        lambda texts: model.assess(texts, 0)[:1],
        f"{score_col} double",
    )
    return scored_df.filter(col(score_col) < threshold).drop(score_col)
