"""SimHash near-deduplication, using vantage-point trees to find fingerprints within a small Hamming distance."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct, xxhash64

from hedgerow.llm.batches import hash_shingles, with_kernel_columns
from hedgerow.llm.components import connected_components
from hedgerow.llm.expressions import quoted, normalize_text
from hedgerow.llm.tables import materialize, unique_column_name
from hedgerow.llm.vantage import find_spanning_links

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 250_000,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``doc_id, text``.

    A fingerprint bit is set if it is set in more than half of the text's shingle hashes, so ties yield 0.
    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest ``doc_id`` in
    the connected component. The search is exact and runs on distinct fingerprints. No text is shuffled.

    Texts are not truncated. Null, empty and blank texts have fingerprint 0 and are linked like any other. Duplicate
    rows are preserved, and ``component_id`` is null only if every ``doc_id`` in the component is null. Other columns
    are ignored, and empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(docs, col("doc_id"), shingle_words)
    representatives = _find_component_representatives(
        fingerprints, max_distance, shard_size
    )
    # Both sides are materialized, so adaptive execution can split partitions skewed by a very common fingerprint.
    return fingerprints.join(representatives.drop("member"), "fingerprint").select(
        col("member").alias("doc_id"),
        "fingerprint",
        col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 250_000,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group formed by `group_near_duplicates`.

    The row with the smallest ``doc_id`` is kept (nulls last), with ties broken by a content hash. Null and blank texts
    belong to the same group, and empty input produces empty output.
    """
    row_key = struct(
        col("doc_id").isNull().alias("no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    representatives = _find_component_representatives(
        _compute_fingerprints(docs, row_key, shingle_words), max_distance, shard_size
    )
    key_col = unique_column_name(docs, "identity")
    row_number_col = unique_column_name(docs, "place")
    retained_keys = representatives.filter(col("member") == col("leader")).select(
        col("leader").alias(key_col)
    )
    content_hash = xxhash64(
        *(quoted(name).cast("string") for name in docs.drop("text").columns)
    )
    # Match the key types exactly so the window reuses the join's partitioning instead of reshuffling the text.
    return (
        docs.withColumn(key_col, row_key.cast(retained_keys.schema[key_col].dataType))
        .join(retained_keys, key_col)
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(content_hash)),
        )
        .filter(col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )


def _compute_fingerprints(
    docs: DataFrame, member_id: Column, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    texts = docs.select(member_id.alias("member"), "text")
    kernel = partial(_simhash, shingle_words=shingle_words)
    return materialize(
        with_kernel_columns(texts, normalize_text(), kernel, "fingerprint long").drop(
            "text"
        )
    )


def _find_component_representatives(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``member`` and its component's minimum as ``leader``."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    components = connected_components(
        find_spanning_links(nodes, max_distance, shard_size)
    )
    labeled_nodes = nodes.join(
        components, col("fingerprint") == col("node"), "left"
    ).select("fingerprint", "member", coalesce("root", "fingerprint").alias("root"))
    representatives = materialize(
        labeled_nodes.groupBy("root").agg(F.min("member").alias("leader"))
    )
    return materialize(labeled_nodes.join(representatives, "root").drop("root"))


def _simhash(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes, doc_indices = hash_shingles(texts, shingle_words)
    n_shingles = np.bincount(doc_indices, minlength=len(texts))
    fingerprints = np.empty((len(texts), 8), np.uint8)
    # Counting each byte's 256 values takes 8 passes over the hashes, whereas counting individual bits would take 64.
    for position, byte in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        bit_counts = (
            np.bincount(doc_indices * 256 + byte, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
        )
        fingerprints[:, position] = np.packbits(2 * bit_counts > n_shingles[:, None])
    return [fingerprints.view(np.int64).ravel()]
