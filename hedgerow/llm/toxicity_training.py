"""Train a toxicity model on labelled documents: learn term log-odds, then calibrate on out-of-fold scores."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)

from hedgerow.llm.batches import hash_shingles, with_kernel_columns
from hedgerow.llm.expressions import normalize_text
from hedgerow.llm.lexicon import Lexicon, LexiconSettings, learn_lexicons
from hedgerow.llm.segments import ExtremeValueLaw
from hedgerow.llm.tables import materialize, sample_by_id
from hedgerow.llm.toxicity import ToxicityModel, logistic

# Odd multipliers, each defining a different MinHash permutation of the shingle hashes.
_MINHASH_ORDERS = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


@dataclass(frozen=True)
class TrainingSettings:
    #: Maximum number of labelled documents to sample from each class.
    max_docs_per_class: int = 20_000
    n_folds: int = 5
    lexicon: LexiconSettings = LexiconSettings()


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit a model on the full texts of a bounded sample of the documents in ``labels`` (``doc_id, toxic``).

    Labels other than 0 and 1 and rows with a null ``doc_id`` are ignored, and conflicting labels resolve to 1. Exact
    duplicates, near duplicates and rows sharing an ID count once, and null text is treated as empty. Without examples
    of both classes, the model finds no passages.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    class_samples = (
        sample_by_id(
            valid_labels.filter(col("toxic") == label), settings.max_docs_per_class
        )
        for label in (0, 1)
    )
    sampled_labels = broadcast(reduce(DataFrame.unionByName, class_samples))
    examples = _deduplicate_examples(
        docs.select("doc_id", normalize_text().alias("text")).join(
            sampled_labels, "doc_id"
        ),
        settings,
    )

    *fold_lexicons, lexicon = learn_lexicons(
        examples, settings.n_folds, settings.lexicon
    )
    toxic, n_words, scores = _score_out_of_fold_segments(examples, fold_lexicons)
    clean_scores = [
        score
        for label, doc_scores in zip(toxic, scores)
        if not label
        for score in doc_scores
    ]
    null_dist = ExtremeValueLaw.fit(
        clean_scores, n_words[toxic == 0].sum(), settings.lexicon.min_log_odds
    )
    evidence = np.array(
        [
            null_dist.surprise(doc_scores, n).sum() if doc_scores else 0.0
            for doc_scores, n in zip(scores, n_words)
        ]
    )

    # Weight each example by the inverse of its class's sampling rate to correct for downsampling.
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    weights = np.array(
        [
            max(class_counts.get(label, 0) / settings.max_docs_per_class, 1)
            for label in (0, 1)
        ]
    )[toxic]
    return ToxicityModel(
        lexicon, null_dist, *_fit_logistic(np.log1p(evidence), toxic, weights)
    )


def _deduplicate_examples(sample: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Deduplicate each class by ``doc_id`` and by each MinHash value, returning ``text, toxic, fold``.

    Otherwise, many duplicates of one toxic text would make all its harmless words look toxic, and an ID shared by many
    rows would push the sample over its size limit.
    """

    def compute_minhashes(texts: pa.Array) -> np.ndarray:
        hashes, doc_indices = hash_shingles(texts, 3)
        signatures = np.full((len(_MINHASH_ORDERS), len(texts)), np.iinfo(np.int64).max)
        for row, multiplier in zip(signatures, _MINHASH_ORDERS):
            np.minimum.at(row, doc_indices, (hashes * multiplier).view(np.int64))
        return signatures

    minhash_cols = [f"min_hash_{n}" for n in range(len(_MINHASH_ORDERS))]
    hashed_df = with_kernel_columns(
        sample,
        col("text"),
        compute_minhashes,
        ", ".join(f"{name} long" for name in minhash_cols),
    )
    hashed_df = materialize(
        hashed_df.withColumn("row_no", monotonically_increasing_id())
    )
    deduped_df = hashed_df.select("doc_id", "toxic", *minhash_cols, "row_no")
    for key_col in ("doc_id", *minhash_cols):
        deduped_df = (
            deduped_df.groupBy("toxic", key_col)
            .agg(F.min(struct("*")).alias("first"))
            .select("first.*")
        )
    examples = hashed_df.join(
        materialize(deduped_df.select("row_no")), "row_no", "left_semi"
    )
    return examples.select(
        "text",
        "toxic",
        pmod(minhash_cols[0], lit(settings.n_folds)).cast("int").alias("fold"),
    )


def _score_out_of_fold_segments(
    examples: DataFrame, lexicons: list[Lexicon]
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return each example's label, word count and segment scores, using the lexicon trained without its fold."""

    def score_batch(batch: pa.Array) -> list:
        n_words = np.zeros(len(batch), np.int64)
        scores = [[] for _ in range(len(batch))]
        for fold, lexicon in enumerate(lexicons):
            doc_indices = np.flatnonzero(batch.field("fold").to_numpy() == fold)
            n_words[doc_indices], segments = lexicon.passages(
                batch.field("text").take(doc_indices)
            )
            for doc_idx, doc_segments in zip(doc_indices, segments):
                scores[doc_idx] = [score for _, _, score in doc_segments]
        return [n_words, scores]

    scored_df = with_kernel_columns(
        examples,
        struct("fold", "text"),
        score_batch,
        "n_words long, scores array<double>",
    )
    table = scored_df.select("toxic", "n_words", "scores").toArrow()
    return (
        table["toxic"].to_numpy(),
        table["n_words"].to_numpy(),
        table["scores"].to_pylist(),
    )


def _fit_logistic(
    feature: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method. A small L2 penalty keeps them finite for separable classes."""
    design = np.column_stack([np.ones(len(feature)), feature])
    l2_penalty = 0.1
    coefs = np.zeros(2)
    for _ in range(50):
        probs = logistic(design @ coefs)
        hessian = design.T @ (
            design * (weights * probs * (1 - probs))[:, None]
        ) + l2_penalty * np.eye(2)
        coefs += np.linalg.solve(
            hessian, design.T @ (weights * (labels - probs)) - l2_penalty * coefs
        )
    return float(coefs[0]), max(float(coefs[1]), 0.0)
