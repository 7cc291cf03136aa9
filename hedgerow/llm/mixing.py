"""Mix sources by target weight into shuffled, equal-sized shards. Runs entirely in the JVM.

Each source is a stream of its documents, reshuffled every epoch, truncated at its target size and split into
fixed-length blocks. A splitting tree allocates each shard an exact number of blocks from each source. Shards receive
disjoint ranges of the permuted blocks, and each shard then shuffles its documents locally.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnan,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hedgerow.llm.expressions import WORD, quoted, normalize_text
from hedgerow.llm.quota_tree import split_quotas
from hedgerow.llm.tables import materialize, unique_column_name

# A prime larger than any block count, so multiplying by it modulo that count permutes the blocks.
_BLOCK_STRIDE = 1_425_089_352_415_399_969


@dataclass(frozen=True)
class MixSettings:
    """Configuration for mixing sources. Sizes are measured in words."""

    #: Output size as a multiple of the total input size.
    volume: float = 1.5
    #: Caps each source's target at this multiple of its size.
    max_epochs: int = 2
    block_words: int = 4096
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self):
        if (
            self.volume < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "the volume must not be negative, and epochs, blocks and shards must not be empty"
            )


@dataclass(frozen=True)
class MixPlan:
    """Source targets and shard assignments for a mix, without the document text."""

    #: ``source_no, source, source_size, n_docs, target``
    sources: DataFrame
    #: ``source_no, doc_id, size``
    documents: DataFrame
    #: ``source_no, doc_id, size, epoch, shard, shuffle_key``: one row per sampled copy of a document.
    placements: DataFrame

    def report(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and words ``taken`` including repeats."""
        sampled = self.placements.select(
            *self.documents.columns, col("size").alias("taken")
        )
        all_docs = sampled.unionByName(self.documents.withColumn("taken", lit(0)))
        totals = all_docs.groupBy(*self.documents.columns).agg(
            F.sum("taken").alias("taken")
        )
        columns = ["doc_id", "size", "source_size", "target", "taken", "source"]
        return totals.join(self.sources, "source_no").select(columns)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(value) for value in cycle])[source_index % len(cycle)]
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan the sampling and sharding of ``docs`` (``doc_id, source, text``) given ``weights`` (``source, weight``).

    The volume is allocated to sources by weight. Any share a source cannot supply within its epoch limit is
    redistributed to the others. Documents are never truncated, so a source misses its target by at most half a
    document. All randomness comes from hashing ids with the seed, with ties broken by ``doc_id``, so results are
    deterministic across reruns and task retries.

    Null is a valid source or id. Sources without a positive weight and documents without words are never sampled.
    Rows with the same ``doc_id`` and ``source`` count as one document of their combined size, and multiple weights for
    a source are summed. Other columns are ignored, and empty input produces an empty plan.
    """
    doc_sizes = docs.groupBy("doc_id", "source").agg(
        F.sum(regexp_count(normalize_text(), lit(WORD))).alias("size")
    )
    doc_sizes = materialize(doc_sizes)
    sources = materialize(_allocate_source_targets(doc_sizes, weights, settings))
    lookup = sources.select("source_no", col("source").alias("named"))
    documents = doc_sizes.join(lookup, col("source").eqNullSafe(col("named"))).select(
        "source_no", "doc_id", "size"
    )

    quotas = sources.withColumn("n_blocks", ceil(col("target") / settings.block_words))
    n_blocks = quotas.agg(F.sum("n_blocks")).first()[0] or 0
    slot_ranges = split_quotas(
        quotas, max(math.ceil(n_blocks / settings.shard_blocks), 1), settings.seed
    )
    slot_ids = sequence("first_slot", col("first_slot") + col("n_slots") - 1)
    # Materialize the slots: the tree expands from one row, so Spark would otherwise underestimate and broadcast them.
    slots = materialize(
        slot_ranges.select("shard", "source_no", explode(slot_ids).alias("slot"))
    )

    shuffle_key = xxhash64(
        lit(settings.seed), "shard", "source_no", "epoch", "doc_id"
    ).alias("shuffle_key")
    placements = _assign_stream_slots(documents, quotas, settings).join(
        slots, ["source_no", "slot"]
    )
    return MixPlan(
        sources,
        documents,
        placements.select(*documents.columns, "epoch", "shard", shuffle_key),
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    shard_column: str | None = None,
) -> DataFrame:
    """Return each row of ``docs`` as many times as `plan_mix` samples it, with the same edge case handling.

    Each partition contains whole shards in shuffled order, so writing the result preserves the mix. All columns are
    returned unchanged regardless of their names. The shard number is added only if ``shard_column`` is set.
    """
    plan = plan_mix(docs, weights, settings)
    key_col = unique_column_name(docs, "identity")
    placement_col = unique_column_name(docs, "place")
    join_key = struct("doc_id", "source").alias(key_col)
    # Collect a document's placements into one row so its text is joined only once, however often it is sampled.
    placements = (
        plan.placements.join(plan.sources, "source_no")
        .groupBy(join_key)
        .agg(collect_list(struct("shard", "shuffle_key")).alias(placement_col))
    )
    copies = (
        docs.select("*", join_key)
        .join(placements, key_col)
        .drop(key_col)
        .withColumn(placement_col, explode(placement_col))
    )
    mixed = copies.repartition(col(placement_col)["shard"]).sortWithinPartitions(
        f"{placement_col}.shard", f"{placement_col}.shuffle_key"
    )
    shard_cols = (
        [col(placement_col)["shard"].alias(shard_column)] if shard_column else []
    )
    return mixed.select(
        *map(quoted, docs.drop(shard_column or placement_col).columns), *shard_cols
    )


def _allocate_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute one target per source by water-filling: its weight times a common level, limited to its cap."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    source_weights = valid_weights.groupBy(col("source").alias("named")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = totals.join(
        source_weights, col("source").eqNullSafe(col("named")), "left"
    ).fillna({"weight": 0.0})

    cap = col("source_size") * settings.max_epochs
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(cap, col("weight")).asc_nulls_last(), "source"
    )
    preceding_caps = F.sum(cap).over(saturation_window) - cap
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(saturation_window)
        + col("weight")
    )
    # Candidate level if only the sources that saturate before this one are capped. The true level is the maximum.
    level = try_divide(
        F.sum("source_size").over(global_window) * settings.volume - preceding_caps,
        remaining_weight,
    )
    share = coalesce(F.max("level").over(global_window), lit(0.0)) * col("weight")
    return sources.withColumn("level", when(col("weight") > 0, level)).select(
        row_number()
        .over(Window.orderBy(asc_nulls_last("source")))
        .cast("long")
        .alias("source_no"),
        "source",
        "source_size",
        "n_docs",
        least(share, cap).alias("target"),
    )


def _assign_stream_slots(
    documents: DataFrame, quotas: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each sampled document copy with its ``slot``, the permuted index of the block containing its midpoint.

    Stream offsets are cumulative sums, computed within hash buckets and then across bucket totals, so a source of n
    documents puts only about sqrt(n) rows into any window partition.
    """
    n_epochs = least(ceil(col("target") / col("source_size")), lit(settings.max_epochs))
    copies = (
        documents.filter(col("size") > 0)
        .join(quotas.filter(col("target") > 0).drop("source"), "source_no")
        .withColumn("epoch", explode(sequence(lit(0), n_epochs - 1)))
        .withColumn("draw", xxhash64(lit(settings.seed), "epoch", "doc_id"))
        .withColumn("bucket", pmod("draw", ceil(sqrt("n_docs"))))
    )
    bucket_keys = ["source_no", "epoch", "bucket"]
    bucket_starts = copies.groupBy(bucket_keys).agg(F.sum("size").alias("size"))
    bucket_starts = bucket_starts.select(
        *bucket_keys, _word_offset(["source_no"], ["epoch", "bucket"]).alias("start")
    )
    midpoint = (
        col("start") + _word_offset(bucket_keys, ["draw", "doc_id"]) + col("size") / 2
    )
    sampled = (
        copies.join(bucket_starts, bucket_keys)
        .withColumn("middle", midpoint)
        .filter(col("middle") < col("target"))
    )
    block = floor(col("middle") / settings.block_words).cast("decimal(18, 0)")
    slot = pmod(
        block * _BLOCK_STRIDE + F.hash(lit(settings.seed), "source_no"), col("n_blocks")
    )
    return sampled.withColumn("slot", slot.cast("long"))


def _word_offset(partition_by: list[str], order_by: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")
