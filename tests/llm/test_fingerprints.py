import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from hedgerow.llm.fingerprints import (
    find_similar_pairs,
    compare_edits,
    count_neighbours,
    simhash_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    prose,
    uses_python_udf,
)
from tests.llm.hamming import make_clustered_fingerprints, find_pairs_within_radius


def weighted_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").lower().encode())
    shingles = [
        b" ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    weights = np.minimum([len(shingle) for shingle in shingles], 64)
    return sum(
        1 << bit
        for bit in range(64)
        if np.where(hashes & np.uint64(1 << bit), weights, -weights).sum() > 0
    )


def test_fingerprints_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e f",
        "x" * 500 + " " + prose(1, 9),
        prose(2, 300),
        prose(3, 200_000),
    ]
    docs = documents(spark, texts, term=texts, weight=texts, key=texts)
    fingerprints_df = simhash_fingerprints(docs.union(docs))
    assert not uses_python_udf(fingerprints_df)
    assert [
        row.fingerprint % 2**64 for row in collect_in_id_order(fingerprints_df)
    ] == list(map(weighted_simhash, texts))


@pytest.mark.parametrize(
    ("radius", "n_blocks", "tile_size"),
    [(3, 6, 512), (3, 4, 16), (5, 7, 64), (0, 1, 8)],
)
def test_block_tables_find_each_similar_pair_once(spark, radius, n_blocks, tile_size):
    fingerprints = make_clustered_fingerprints(900)
    df = spark.createDataFrame(
        pa.table({"fingerprint": [*fingerprints, *fingerprints[:50], None]})
    )
    pairs_df = find_similar_pairs(df, radius, n_blocks, tile_size)
    assert sorted(map(tuple, pairs_df.collect())) == find_pairs_within_radius(
        fingerprints, radius
    )


def test_neighbour_counts_include_exact_and_near_duplicates(spark):
    df = spark.createDataFrame(pa.table({"fingerprint": [0, 0, 0, 0b111, 0b1111, -1]}))
    assert dict(count_neighbours(df).collect()) == {0: 3, 0b111: 4, 0b1111: 1, -1: 0}


def test_similarity_reflects_text_overlap(spark):
    texts = [prose(1, 2000), prose(2, 2000), None]
    edits = documents(
        spark,
        texts,
        edited_text=[texts[0] + " more", prose(3, 2000), ""],
        next_id=[1, 1, None],
    )
    minor_edit, replaced, empty = collect_in_id_order(compare_edits(edits))
    assert minor_edit.near_edited > 0.9 and 0.3 < minor_edit.near_next < 0.7
    assert 0.3 < replaced.near_edited < 0.7 and replaced.near_next == 1
    assert (empty.fingerprint, empty.n_chars, empty.near_edited, empty.near_next) == (
        "0" * 16,
        0,
        1,
        None,
    )


def test_texts_with_duplicate_ids_are_fingerprinted_separately(spark):
    texts = [prose(1, 50), prose(1, 50), prose(2, 90), prose(3, 9), prose(4, 9)]
    edits = documents(
        spark,
        texts,
        doc_id=[1, 1, 1, None, None],
        edited_text=texts,
        next_id=[1] * 5,
        content=texts,
    )
    actual = sorted(
        (row.n_chars, int(row.fingerprint, 16), row.near_edited)
        for row in compare_edits(edits).collect()
    )
    assert actual == sorted(
        (len(text), weighted_simhash(text), 1) for text in set(texts)
    )


def test_handles_empty_input_and_null_id(spark):
    assert (
        find_similar_pairs(simhash_fingerprints(documents(spark, []))).collect() == []
    )
    null_id_df = simhash_fingerprints(documents(spark, ["a", ""], doc_id=[1, None]))
    assert tuple(collect_in_id_order(null_id_df)[-1]) == (None, 0)
