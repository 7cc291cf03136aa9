"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The tables are ``documents`` (``doc_id, text, source``), ``labels`` (``doc_id, toxic``) and ``pages``
(``page_id, url, html``).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from hedgerow.llm import personal_labelers, secret_scan
from hedgerow.llm.bpe import BpeTokenizer, encode_and_decode
from hedgerow.llm.expressions import to_hex64
from hedgerow.llm.html_text import extract_text
from hedgerow.llm.mixing import assign_cyclic_weights, plan_mix
from hedgerow.llm.near_duplicates import group_near_duplicates
from hedgerow.llm.personal_data import find_personal_data
from hedgerow.llm.repetition import evaluate_repetition
from hedgerow.llm.spans import summarize_spans
from hedgerow.llm.tables import read_table
from hedgerow.llm.toxicity import ToxicityModel, score_toxicity
from hedgerow.llm.toxicity_training import train_toxicity_model

#: Mixing weights, assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (3, 1, 2)

TOKENIZER_FILE = "word_bpe_49k.json"


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    metrics = evaluate_repetition(_read_texts(spark, data_dir))
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return metrics.select(*first_cols, *metrics.drop("text", *first_cols).columns)


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).report()


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic passages, and whether its label was held out of training."""
    docs = _read_texts(spark, data_dir)
    scored = score_toxicity(docs, fit_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "passages"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate group."""
    return group_near_duplicates(_read_texts(spark, data_dir)).withColumn(
        "fingerprint", to_hex64(col("fingerprint"))
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data (PII) spans, with counts and a digest of the rule-based matches."""
    detections = find_personal_data(_read_texts(spark, data_dir))
    return detections.select(
        "doc_id", *summarize_spans(col("personal_data"), personal_labelers.RULE_KINDS)
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secret spans, with counts and a digest of the rule-based matches."""
    docs = _read_texts(spark, data_dir)
    detections = secret_scan.find_secrets(
        docs,
        secret_scan.train_markov_scorer(secret_scan.generate_training_samples(docs)),
    )
    return detections.select(
        "doc_id", *summarize_spans(col("secrets"), secret_scan.RULE_KINDS)
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    return encode_and_decode(
        _read_texts(spark, data_dir), load_tokenizer(tokenizer_dir)
    ).select("doc_id", *token_digests())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's title and visible text."""
    texts = extract_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.select(
        "page_id", "url", "title", "text", length("text").cast("long").alias("n_chars")
    )


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a model on two thirds of the labels in ``data_dir``, holding out the rest for evaluation."""
    return train_toxicity_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the production tokenizer from a local directory, which defaults to ``$TOKENIZER_DIR``."""
    return BpeTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_digests() -> list[Column]:
    """Return columns for ``n_tokens`` and the checksums of ``token_ids`` (space-separated decimal) and ``decoded``."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
