"""Allocate exact block quotas to shards as a uniform shuffle would, without moving blocks. Runs entirely in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from hedgerow.llm.expressions import bind, prefix_scan, uniform

# By Hoeffding's bound, a hypergeometric count deviates from its mean by more than sqrt(20 n) with probability < 1e-17.
_TAIL_FACTOR = 20

# The node count doubles at each level, so repartition after this many levels.
_LEVELS_PER_STAGE = 8


def split_quotas(quotas: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each shard a contiguous range of each source's slots, given ``quotas`` of ``source_no, n_blocks``.

    Returns ``shard, source_no, first_slot, n_slots``. A source's ranges partition ``[0, n_blocks)`` exactly, and shard
    totals differ by at most one. The root of a binary tree holds all quotas, one entry per source. Each node assigns a
    multivariate hypergeometric sample of its quotas to its left child and the remainder to its right child.
    """
    root_range = _slot_range(
        col("source_no").cast("long"), lit(0).cast("long"), col("n_blocks").cast("long")
    )
    nodes = quotas.agg(sort_array(collect_list(root_range)).alias("runs")).select(
        lit(0).cast("long").alias("shard"),
        lit(n_shards).cast("long").alias("n_shards"),
        "runs",
    )
    children = _split_node(seed)
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(inline(children)).filter(col("n_shards") > 0)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    return nodes.select("shard", inline("runs")).filter(col("n_slots") > 0)


def hypergeometric(
    n_good: Column, n_bad: Column, n_draws: Column, key: Column
) -> Column:
    """Sample the number of good items in ``n_draws`` draws without replacement. Deterministic for a given ``key``.

    Uses the Gumbel-max trick: a single pass over the possible counts tracks their unnormalized log-probabilities, adds
    Gumbel noise and takes the argmax, which selects each count with its exact probability.
    """
    mean = coalesce(
        try_divide(n_draws.cast("double") * n_good, n_good + n_bad), lit(0.0)
    )
    max_deviation = sqrt(_TAIL_FACTOR * least(n_good, n_draws))
    min_count = greatest(lit(0), n_draws - n_bad, floor(mean - max_deviation))
    max_count = least(n_good, n_draws, ceil(mean + max_deviation))

    def make_state(log_weight: Column, score: Column, count: Column) -> Column:
        return struct(
            log_weight.alias("log_weight"), score.alias("score"), count.alias("count")
        )

    def update_state(acc: Column, count: Column) -> Column:
        score = acc["log_weight"] - log(-log(uniform(key, count)))
        pmf_ratio = (
            (n_good - count)
            / (count + 1)
            * (n_draws - count)
            / (n_bad - n_draws + count + 1)
        )
        best_count = when(score > acc["score"], count).otherwise(acc["count"])
        return make_state(
            acc["log_weight"] + log(pmf_ratio),
            greatest(score, acc["score"]),
            best_count,
        )

    initial_state = make_state(lit(0.0), lit(float("-inf")), lit(0).cast("long"))
    return aggregate(sequence(min_count, max_count), initial_state, update_state)[
        "count"
    ]


def multivariate_hypergeometric(sizes: Column, n_draws: Column, key: Column) -> Column:
    """Sample per-category counts for ``n_draws`` draws without replacement from categories of the given ``sizes``.

    The draws are split recursively between the two halves of the categories. Each level is one pass over an array,
    so n categories take O(n log n) steps.
    """

    def sample_counts(params: Column) -> Column:
        def count_items_before(category: Column) -> Column:
            return coalesce(
                get(params["ends"], least(category, size(params["ends"])) - 1), lit(0)
            )

        def split_level(counts: Column, level: Column) -> Column:
            def split_count(count: Column, index: Column) -> Column:
                low, middle, high = (
                    count_items_before(call_function("shiftleft", 2 * index + n, level))
                    for n in range(3)
                )
                sample_args = array(
                    middle - low, high - middle, xxhash64(params["key"], level, index)
                )
                left_count = bind(
                    sample_args,
                    lambda args: hypergeometric(args[0], args[1], count, args[2]),
                )
                return bind(left_count, lambda n_left: array(n_left, count - n_left))

            return flatten(transform(counts, split_count))

        top_level = log2(greatest(size(params["ends"]) - 1, lit(1)) + 0.5).cast("int")
        counts = aggregate(
            sequence(top_level, lit(0), lit(-1)), array(params["draws"]), split_level
        )
        return F.slice(counts, 1, size(params["ends"]))

    ends = prefix_scan(sizes, lambda a, b: a + b)
    return bind(
        struct(
            ends.alias("ends"), n_draws.cast("long").alias("draws"), key.alias("key")
        ),
        sample_counts,
    )


def _slot_range(source_no: Column, first_slot: Column, n_slots: Column) -> Column:
    return struct(
        source_no.alias("source_no"),
        first_slot.alias("first_slot"),
        n_slots.alias("n_slots"),
    )


def _split_node(seed: int) -> Column:
    """Return a node's two children. For a single-shard node, the left child gets no shards or slots."""
    shard = col("shard")
    n_shards = col("n_shards")
    slot_ranges = col("runs")
    left_shards = shiftright(n_shards, 1)
    total_slots = aggregate(
        slot_ranges,
        lit(0).cast("long"),
        lambda acc, slot_range: acc + slot_range["n_slots"],
    )

    def make_node(
        first_shard: Column, shard_count: Column, node_ranges: Column
    ) -> Column:
        non_empty_ranges = F.filter(
            node_ranges, lambda slot_range: slot_range["n_slots"] > 0
        )
        return struct(
            first_shard.alias("shard"),
            shard_count.alias("n_shards"),
            non_empty_ranges.alias("runs"),
        )

    def make_left_range(slot_range: Column, n_left: Column) -> Column:
        return _slot_range(slot_range["source_no"], slot_range["first_slot"], n_left)

    def make_right_range(slot_range: Column, n_left: Column) -> Column:
        return _slot_range(
            slot_range["source_no"],
            slot_range["first_slot"] + n_left,
            slot_range["n_slots"] - n_left,
        )

    def make_children(left_counts: Column) -> Column:
        right = make_node(
            shard + left_shards,
            n_shards - left_shards,
            zip_with(slot_ranges, left_counts, make_right_range),
        )
        return array(
            make_node(
                shard, left_shards, zip_with(slot_ranges, left_counts, make_left_range)
            ),
            right,
        )

    n_draws = call_function("div", total_slots * left_shards, n_shards)
    key = xxhash64(lit(seed), shard, n_shards)
    return bind(
        multivariate_hypergeometric(slot_ranges["n_slots"], n_draws, key), make_children
    )
