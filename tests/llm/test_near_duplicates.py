import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from hedgerow.llm.components import connected_components, local_components
from hedgerow.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from hedgerow.llm.vantage import find_close_pairs, find_spanning_links
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    collect_in_id_order,
    prose,
)
from tests.llm.hamming import make_clustered_fingerprints, find_pairs_within_radius


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        left = components.setdefault(a, {a})
        right = components.setdefault(b, {b})
        if left is not right:
            left |= right
            components.update(dict.fromkeys(right, left))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    ("radius", "shard_size"), [(3, 100), (3, 100_000), (6, 500), (1, 500)]
)
def test_vantage_point_tree_search_matches_brute_force(spark, radius, shard_size):
    fingerprints = make_clustered_fingerprints(6000)
    pairs = find_close_pairs(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        radius,
        shard_size,
    ).toArrow()
    assert sorted(
        zip(pairs["a"].to_pylist(), pairs["b"].to_pylist())
    ) == find_pairs_within_radius(fingerprints, radius)


def test_connects_dense_cluster_without_emitting_all_pairs(spark):
    fingerprints = np.unique([1 << a | 1 << b for a in range(62) for b in range(62)])
    edges = find_spanning_links(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    )
    assert edges.count() < len(find_pairs_within_radius(fingerprints, 3)) / 10
    assert [row.root for row in connected_components(edges).collect()] == [1] * (
        len(fingerprints) - 1
    )


def test_connected_components_on_path_and_star_graphs(spark):
    shuffled = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(range(50), range(1, 51)),
        *zip(shuffled, shuffled[1:]),
        *((299, n) for n in range(200, 300)),
        (1, 0),
    ]
    expected = find_connected_components(edges)
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
    local_roots = local_components(
        300, [tuple(np.array(edges[start::3]).T) for start in range(3)]
    )
    assert local_roots.tolist() == [expected.get(node, node) for node in range(300)]


def test_groups_match_brute_force(spark):
    edits = [f"{prose(1, 400)} {prose(seed, seed % 20)}" for seed in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *edits,
        "TWO\nwords",
        *[prose(2, 50)] * 30,
        prose(3, 400_000),
    ]
    fingerprints = list(map(simhash, texts))
    ids = range(len(texts))
    expected = find_connected_components(
        (a, b)
        for a in ids
        for b in ids
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    rows = collect_in_id_order(
        group_near_duplicates(documents(spark, texts, fingerprint=texts, member=texts))
    )
    assert [(row.fingerprint % 2**64, row.component_id) for row in rows] == [
        (fingerprints[n], expected[n]) for n in ids
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "a", "x"),
        (5, "a", "x"),
        (6, "A", "y"),
        (None, "a", "z"),
        (None, "b", None),
        (5, "c", "w"),
    ]
    rows += [(8, None, "v"), (9, " ", "u")]
    actual = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string, identity string")
    ).collect()
    assert sorted(map(tuple, actual), key=str) == [
        (5, "a", "x"),
        (5, "c", "w"),
        (8, None, "v"),
        (None, "b", None),
    ]


def test_deduplication_shuffles_texts_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = session.range(5).selectExpr("id AS doc_id", "string(id) AS text")
    # One exchange for the texts, and one for the rows to keep.
    assert get_executed_plan(drop_near_duplicates(docs)).count("Exchange") == 2


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
