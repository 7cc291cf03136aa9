"""Weighted SimHash fingerprints and exact Hamming-distance search using permuted block tables. Runs in the JVM."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_count,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    getbit,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from hedgerow.llm.expressions import (
    to_hex64,
    array_literal,
    quoted,
    normalize_text,
    extract_words,
)
from hedgerow.llm.tables import materialize

_BITS = 64

# Longer terms are rarer and more informative, but cap the weight so one very long string cannot dominate a text.
_MAX_TERM_WEIGHT = 64


def simhash_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), term_words: int = 5
) -> DataFrame:
    """Return the ``keys`` and a 64-bit SimHash ``fingerprint`` computed over each full ``text``.

    A term is a lowercase shingle of ``term_words`` words, or the entire text if it is shorter. Its weight is its length
    in bytes, capped at 64. Each occurrence adds the weight for every set bit of its hash and subtracts it for every
    unset bit. A fingerprint bit is 1 if its sum is positive, so ties give 0. Weights depend only on the text, so
    fingerprints are comparable across corpora.

    Null, empty or blank text has fingerprint 0. Rows with the same keys, including null keys, are aggregated into one
    row, so duplicating a row does not change the result. Other columns are ignored, and empty input gives empty output.
    The sums are partially aggregated before the shuffle.
    """
    key = struct(*map(quoted, keys)).alias("key")
    tokenized = docs.select(key, extract_words(lower(normalize_text())).alias("words"))
    starts = sequence(lit(1), greatest(size("words") - term_words + 1, lit(1)))
    term = concat_ws(" ", F.slice("words", col("start"), term_words))
    terms = tokenized.select("key", "words", explode(starts).alias("start")).select(
        "key", term.alias("term")
    )
    weight = least(octet_length("term"), lit(_MAX_TERM_WEIGHT)).cast("long")
    hashed = terms.select("key", xxhash64("term").alias("hash"), weight.alias("weight"))

    def majority_bit(bit: int) -> Column:
        signed_weight = (getbit("hash", lit(bit)) * 2 - 1) * col("weight")
        return shiftleft((F.sum(signed_weight) > 0).cast("long"), bit)

    fingerprint = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), map(majority_bit, range(_BITS))
    )
    by_key = hashed.groupBy(*(col("key")[name].alias(name) for name in keys))
    return by_key.agg(fingerprint.alias("fingerprint"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / _BITS


def find_similar_pairs(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6, tile_size: int = 512
) -> DataFrame:
    """Return each pair ``a < b`` of distinct ``fingerprint`` values within Hamming distance ``radius`` exactly once.

    Exact duplicates share a fingerprint and are not expanded into pairs. Null fingerprints never match.
    """
    matches = _find_neighbours(
        _count_by_fingerprint(fingerprints), radius, n_blocks, tile_size
    )
    pairs = matches.select(
        col("fingerprint").alias("a"), explode("matches.fingerprint").alias("b")
    )
    return pairs.filter(col("a") < col("b"))


def count_neighbours(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6, tile_size: int = 512
) -> DataFrame:
    """Count the other rows within ``radius`` bits of each distinct ``fingerprint``, as ``n_neighbours``."""
    counts = _count_by_fingerprint(fingerprints)
    exact_matches = counts.select("fingerprint", (col("n_rows") - 1).alias("found"))
    near_matches = _find_neighbours(counts, radius, n_blocks, tile_size).select(
        "fingerprint",
        aggregate(
            "matches.n_rows", lit(0).cast("long"), lambda total, n: total + n
        ).alias("found"),
    )
    return (
        exact_matches.unionByName(near_matches)
        .groupBy("fingerprint")
        .agg(F.sum("found").alias("n_neighbours"))
    )


def compare_edits(edits: DataFrame, radius: int = 3) -> DataFrame:
    """Compare each document's fingerprint with those of its edited version and of another document.

    Expects ``doc_id, text, edited_text, next_id``. For each document, returns ``n_chars``, ``edited_sha256``, both
    fingerprints in hexadecimal, the `fingerprint_similarity` to the edited version (``near_edited``) and to document
    ``next_id`` (``near_next``, null if it is missing), and ``n_neighbours``, the number of other documents within
    ``radius`` bits.

    Null text is treated as empty, and rows are deduplicated. Different texts with the same ``doc_id``, including a null
    one, each get their own row. If ``next_id`` matches several texts, the smallest fingerprint is used. Other columns
    are ignored, and empty input gives empty output.
    """
    texts = [normalize_text(), normalize_text("edited_text")]
    content_hash = xxhash64(*texts).alias("content")
    versions = edits.select("doc_id", content_hash, array(*texts).alias("texts"))
    versions = versions.select(
        "doc_id", "content", posexplode("texts").alias("version", "text")
    )
    fingerprints = simhash_fingerprints(
        versions, ["doc_id", "content", "version"]
    ).select(
        "doc_id",
        "content",
        when(col("version") == 0, col("fingerprint")).alias("fingerprint"),
        when(col("version") == 1, col("fingerprint")).alias("edited"),
    )
    metadata = edits.select(
        "doc_id",
        content_hash,
        "next_id",
        length(normalize_text()).cast("long").alias("n_chars"),
        sha2(normalize_text("edited_text"), 256).alias("edited_sha256"),
    )
    merged = metadata.unionByName(fingerprints, allowMissingColumns=True)
    summary = materialize(
        merged.groupBy("doc_id", "content").agg(
            *(F.min(c).alias(c) for c in merged.columns[2:])
        )
    )
    next_docs = summary.groupBy(col("doc_id").alias("next_id")).agg(
        F.min("fingerprint").alias("following")
    )
    return (
        summary.join(next_docs, "next_id", "left")
        .join(materialize(count_neighbours(summary, radius)), "fingerprint")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            to_hex64(col("fingerprint")).alias("fingerprint"),
            to_hex64(col("edited")).alias("edited_fingerprint"),
            fingerprint_similarity(col("fingerprint"), col("edited")).alias(
                "near_edited"
            ),
            fingerprint_similarity(col("fingerprint"), col("following")).alias(
                "near_next"
            ),
            "n_neighbours",
        )
    )


def _count_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    non_null = fingerprints.filter(col("fingerprint").isNotNull())
    return non_null.groupBy("fingerprint").agg(count("*").alias("n_rows"))


def _table_masks(radius: int, n_blocks: int) -> list[int]:
    """Return one signed bitmask per table, selecting the blocks that its permutation moves to the front.

    A pair within the radius differs in at most ``radius`` blocks, so it matches on all leading blocks of at least one
    table. Six blocks at radius 3 give 20 tables with keys of about 32 bits, which keeps buckets small for up to tens of
    billions of fingerprints.
    """
    if not 0 <= radius < n_blocks <= _BITS:
        raise ValueError(
            "there must be more blocks than the radius has bits, and at most 64"
        )
    boundaries = [_BITS * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = map(sum, combinations(blocks, n_blocks - radius))
    return [mask - (1 << _BITS) if mask >> (_BITS - 1) else mask for mask in masks]


def _find_neighbours(
    fingerprint_counts: DataFrame, radius: int, n_blocks: int, tile_size: int
) -> DataFrame:
    """Return ``fingerprint, matches`` rows. Each neighbour appears exactly once across a fingerprint's rows.

    To handle skew, large buckets are split into tiles of about ``tile_size`` entries that run in different tasks. Each
    fingerprint is joined to a whole tile as a single row, so candidates outside the radius are never exploded.
    """
    masks = array_literal(_table_masks(radius, n_blocks), "long")
    entries = fingerprint_counts.select(
        "*", posexplode(masks).alias("table", "mask")
    ).select(
        "fingerprint",
        "n_rows",
        "table",
        col("fingerprint").bitwiseAND(col("mask")).alias("prefix"),
    )
    collisions = entries.groupBy("table", "prefix").count().filter(col("count") > 1)
    buckets = materialize(
        collisions.select(
            "table", "prefix", ceil(col("count") / tile_size).alias("n_tiles")
        )
    )
    members = materialize(entries.join(buckets, ["table", "prefix"]))
    tiles = members.groupBy(
        "table", "prefix", pmod(xxhash64("fingerprint"), "n_tiles").alias("tile")
    ).agg(collect_list(struct("fingerprint", "n_rows")).alias("candidates"))
    probes = members.withColumn("tile", explode(sequence(lit(0), col("n_tiles") - 1)))

    def is_match(candidate: Column) -> Column:
        diff_bits = candidate["fingerprint"].bitwiseXOR(col("fingerprint"))
        first_table = (
            array_position(transform(masks, lambda mask: diff_bits.bitwiseAND(mask)), 0)
            - 1
        )
        return bit_count(diff_bits).between(1, radius) & (first_table == col("table"))

    joined = probes.join(tiles, ["table", "prefix", "tile"])
    return joined.select(
        "fingerprint", F.filter("candidates", is_match).alias("matches")
    )
