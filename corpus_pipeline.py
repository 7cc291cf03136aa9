"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage reads the previous stage's output, and all but the last preserve the input columns. See each operator for
its handling of null and empty texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from hedgerow.llm import jobs
from hedgerow.llm.bpe import encode_and_decode
from hedgerow.llm.mixing import assign_cyclic_weights, mix_documents
from hedgerow.llm.near_duplicates import drop_near_duplicates
from hedgerow.llm.secret_scan import (
    generate_training_samples,
    redact_secrets,
    train_markov_scorer,
)
from hedgerow.llm.spans import REDACTION_MARK
from hedgerow.llm.tables import materialize, read_table
from hedgerow.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on ``labels`` in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, jobs.fit_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for redacted texts. No rows are dropped."""
    redacted = redact_secrets(
        docs, train_markov_scorer(generate_training_samples(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted
    n_chars = when(col("text").contains(REDACTION_MARK), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights. Texts without words are excluded."""
    return mix_documents(docs, assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` for each input row, with checksums of the ids and the decoded text."""
    return encode_and_decode(docs, jobs.load_tokenizer()).select(
        "doc_id", "source", "token_ids", *jobs.token_digests()
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``, keeping each one's output under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
