import math
from collections import Counter, defaultdict
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hedgerow.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from hedgerow.llm.quota_tree import (
    hypergeometric,
    multivariate_hypergeometric,
    split_quotas,
)
from tests.llm.corpus import documents, collect_in_id_order, uses_python_udf

SMALL_SHARDS = MixSettings(block_words=40, shard_blocks=25)


def make_weights_df(spark, **source_weights):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight double"
    )


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["big"] * 600 + ["mid"] * 250 + ["Small"] * 30 + [None] * 120
    return documents(
        spark, ["word " * (n % 19 + 1) for n in range(1000)], source=sources
    )


@pytest.mark.parametrize(
    ("good", "bad", "draws"), [(5, 7, 6), (300, 900, 500), (4, 0, 2), (0, 0, 0)]
)
def test_hypergeometric_samples_match_distribution(spark, good, bad, draws):
    param_cols = (lit(value).cast("long") for value in (good, bad, draws))
    observed = dict(
        spark.range(8000)
        .groupBy(hypergeometric(*param_cols, col("id")))
        .count()
        .collect()
    )
    counts = range(draws + 1)
    pmf = [
        math.comb(good, k) * math.comb(bad, draws - k) / math.comb(good + bad, draws)
        for k in counts
    ]
    assert np.cumsum([observed.get(k, 0) / 8000 for k in counts]) == pytest.approx(
        np.cumsum(pmf), abs=0.02
    )


@pytest.mark.parametrize(
    ("sizes", "draws"), [([3, 0, 4, 1, 2], 4), ([2, 3], 2), ([5], 3), ([], 0)]
)
def test_multivariate_hypergeometric_samples_match_distribution(spark, sizes, draws):
    sample_col = multivariate_hypergeometric(
        lit(sizes).cast("array<long>"), lit(draws), col("id")
    )
    observed = Counter(
        tuple(row[0]) for row in spark.range(8000).select(sample_col).collect()
    )
    support = [
        counts
        for counts in product(*(range(size + 1) for size in sizes))
        if sum(counts) == draws
    ]
    pmf = {
        counts: math.prod(map(math.comb, sizes, counts)) / math.comb(sum(sizes), draws)
        for counts in support
    }
    assert {counts: n / 8000 for counts, n in observed.items()} == pytest.approx(
        pmf, abs=0.015
    )


def test_split_quotas_handles_many_sources(spark):
    quotas_df = spark.range(100_000).selectExpr(
        "id AS source_no", "id % 3 + 1 AS n_blocks"
    )
    runs = split_quotas(quotas_df, 4).toArrow()
    assert np.array_equal(
        np.bincount(runs["source_no"], runs["n_slots"]), np.arange(100_000) % 3 + 1
    )
    assert np.ptp(np.bincount(runs["shard"], runs["n_slots"], minlength=4)) <= 1


@pytest.mark.parametrize("n_shards", [1, 300])
def test_split_quotas_assigns_each_block_once_and_balances_shards(spark, n_shards):
    quotas = {1: 9000, 2: 3001, 3: 1, 4: 0}
    quotas_df = spark.createDataFrame(
        list(quotas.items()), "source_no long, n_blocks long"
    )
    runs = split_quotas(quotas_df, n_shards).collect()
    slots, shard_sizes = defaultdict(list), Counter()
    for run in runs:
        slots[run.source_no] += range(run.first_slot, run.first_slot + run.n_slots)
        shard_sizes[run.shard] += run.n_slots
    assert all(
        sorted(slots[source]) == list(range(quota)) for source, quota in quotas.items()
    )
    assert (
        sorted(shard_sizes) == list(range(n_shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    if n_shards > 1:
        assert np.var(
            [run.n_slots for run in runs if run.source_no == 1]
        ) == pytest.approx(40 * 3 / 16, rel=0.25)


def test_targets_are_capped_and_met(spark, corpus):
    report = plan_mix(
        corpus, assign_cyclic_weights(corpus, (3, 1, 2)), SMALL_SHARDS
    ).report()
    assert not uses_python_udf(report)
    rows = collect_in_id_order(report)
    sizes, targets = (
        {row.source: row[name] for row in rows} for name in ("source_size", "target")
    )
    # With weights Small 3, big 1, mid 2 and null 3, every source except big reaches its cap.
    capped = {source: 2 * sizes[source] for source in ("Small", "mid", None)}
    assert targets == pytest.approx(
        {**capped, "big": 1.5 * sum(sizes.values()) - sum(capped.values())}
    )
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target)
            <= 19 / 2
        )
    assert all(row.taken in (row.size, 2 * row.size) for row in rows)
    repartitioned = corpus.repartition(7)
    assert (
        collect_in_id_order(
            plan_mix(
                repartitioned,
                assign_cyclic_weights(repartitioned, (3, 1, 2)),
                SMALL_SHARDS,
            ).report()
        )
        == rows
    )


def test_shards_are_contiguous_balanced_and_shuffled(spark, corpus):
    weights_df = make_weights_df(spark, big=2.0, mid=1.0, Small=0.0)
    mixed = mix_documents(
        corpus, weights_df, SMALL_SHARDS, shard_column="shard"
    ).collect()
    planned = (
        plan_mix(corpus, weights_df, SMALL_SHARDS)
        .report()
        .filter("taken > 0")
        .collect()
    )
    assert Counter(row.doc_id for row in mixed) == {
        row.doc_id: row.taken // row.size for row in planned
    }
    shards = [list(rows) for _, rows in groupby(mixed, lambda row: row.shard)]
    assert len(shards) == len({row.shard for row in mixed}) == 15
    for rows in shards:
        assert 900 < sum(len(row.text.split()) for row in rows) < 1100
        assert {row.source for row in rows} == {"big", "mid"}
        assert len(list(groupby(row.source for row in rows))) > 10


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (2, None, "s"),
        (3, "", "empty"),
        (None, "c", None),
    ]
    rows.append((4, "long " * 300_000, "t"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.selectExpr(
        "*", "1 AS size", "2 AS place", "3 AS identity", "4 AS shard"
    )
    settings = MixSettings(volume=5)
    weights_df = assign_cyclic_weights(docs, [1])
    report = collect_in_id_order(plan_mix(docs, weights_df, settings).report())
    assert [(row.size, row.taken) for row in report] == [
        (4, 8),
        (0, 0),
        (0, 0),
        (300_000, 600_000),
        (1, 2),
    ]
    mixed = mix_documents(docs, weights_df, settings)
    assert mixed.columns == docs.columns
    assert Counter(mixed.collect()) == Counter(docs.filter("text != ''").collect() * 2)


def test_handles_empty_documents_or_weights(spark, corpus):
    assert (
        mix_documents(corpus.limit(0), make_weights_df(spark, big=1.0)).collect() == []
    )
    assert mix_documents(corpus, make_weights_df(spark)).collect() == []
