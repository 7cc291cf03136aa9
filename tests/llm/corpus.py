"""Helpers for building and inspecting small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa qui ro sa té ul vo wi xe yo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two Words",
    "ÄÖ ß İ Σας 漢字 😀 a\u00a0b\u2003c",
    "a\x0bb\x0cc\rd\x1ce\x00f\x85g",
]


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, texts: list[str | None], **extra_columns: list
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0, unless ``doc_id`` is passed as an extra column."""
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def collect_in_id_order(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        name in get_executed_plan(df) for name in ("EvalPython", "InArrow", "InPandas")
    )
