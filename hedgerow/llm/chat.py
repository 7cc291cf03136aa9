"""Format conversations as training texts with a loss mask, using columnar operations on Arrow buffers."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    octet_length,
    row_number,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hedgerow.llm.batches import (
    lengths_to_offsets,
    get_string_buffers,
    with_kernel_columns,
)
from hedgerow.llm.expressions import normalize_text
from hedgerow.llm.tables import materialize

# A turn range with more parts than this is skewed by duplicate turn numbers and cannot be split by turn alone.
_OVERSIZED_CONVERSATION_PARTS = 8

# Length of the text prefix used in the partition key for skewed ranges. The text itself is not truncated.
_ROUTING_CHARS = 16


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders each turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Within roles and texts, these markers and the ``reserved`` strings are escaped by inserting a backslash after their
    first character. Already escaped strings get another backslash, so escaping is reversible: ``</s>`` becomes
    ``<\/s>``, which becomes ``<\\/s>``. All other text, including backslashes, is unchanged.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    #: Strings that common tokenizers treat as control tokens.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    #: Roles whose texts contribute to the training loss.
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        # These checks ensure that control strings cannot overlap or form across a text boundary.
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} is too short, or holds a backslash or the start of a control string"
                )
            if sum(other.startswith(control) for other in self.controls) > 1:
                raise ValueError(f"{control!r} begins another control string")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, texts: pa.Array) -> pa.Array:
        for first_char, suffix_pattern in self._patterns():
            texts = pc.replace_substring_regex(
                texts, rf"({first_char})(\\*(?:{suffix_pattern}))", r"\1\\\2"
            )
        return texts

    def unescape(self, text: str) -> str:
        if "\\" in text:
            for first_char, suffix_pattern in self._patterns():
                text = re.sub(
                    rf"({first_char})\\(\\*(?:{suffix_pattern}))", r"\1\2", text
                )
        return text

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation back into its original (role, text) pairs."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in formatted.split(self.turn_end)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.text_start))) for turn in turns
        ]

    def _patterns(self) -> Iterator[tuple[str, str]]:
        for first_char, controls in groupby(sorted(self.controls), itemgetter(0)):
            yield re.escape(first_char), "|".join(
                re.escape(control[1:]) for control in controls
            )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 4096,
    max_bytes: int = 8 << 20,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as one training text per conversation.

    Returns ``conv_id, part, n_turns, formatted, loss_spans``. The spans locate the trained roles' texts as code point
    offsets in ``formatted``, end exclusive. ``part`` is null unless the conversation exceeds ``max_turns`` rows or
    reaches ``max_bytes``. Such conversations are distributed across tasks by row range and returned in parts;
    concatenate them in ``part`` order to get the full text. The roles and texts in a part may exceed ``max_bytes``,
    but by less than one turn.

    Rows are ordered by turn (nulls last), role and text. Duplicates are preserved. Null roles and texts are treated as
    empty, and rows with a null ``conv_id`` form one conversation. Texts are never truncated, other columns are
    ignored, and empty input yields empty output.
    """
    if min(max_turns, max_bytes) < 1:
        raise ValueError("a part holds at least one turn and one byte")
    df = turns.select(
        "conv_id",
        "turn",
        normalize_text("role").alias("role"),
        normalize_text().alias("text"),
    )
    df = df.withColumn(
        "n_bytes", octet_length("role").cast("long") + octet_length("text")
    )
    window = Window.partitionBy("conv_id", "block").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    bytes_before = F.sum("n_bytes").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("n_bytes")
    part_idx = floor((col("place") - 1) / max_turns) + floor(
        col("bytes_before") / max_bytes
    )
    parts = (
        _with_blocks(df, max_turns, max_bytes)
        .withColumns({"place": row_number().over(window), "bytes_before": bytes_before})
        .groupBy("conv_id", "block", part_idx.alias("run"))
        .agg(sort_array(collect_list(struct("place", "role", "text"))).alias("turns"))
        .select(
            "conv_id",
            when(col("block").isNotNull(), struct("block", "run")).alias("part"),
            "turns",
        )
    )
    schema = "n_turns long, formatted string, loss_spans array<struct<start: long, end: long>>"
    return with_kernel_columns(
        parts, col("turns"), partial(_render_conversations, template=template), schema
    ).drop("turns")


def _with_blocks(df: DataFrame, max_turns: int, max_bytes: int) -> DataFrame:
    """Add ``block``, an order-preserving partition key that splits oversized conversations and is null otherwise."""
    turn = coalesce(col("turn").cast("long"), lit((1 << 63) - 1))
    turn_range = call_function("div", turn, lit(max_turns))
    ranges = df.groupBy(col("conv_id").alias("long_id"), turn_range)
    range_sizes = ranges.agg(
        count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
    )
    flags = range_sizes.groupBy("long_id").agg(
        ((F.sum("n_rows") > max_turns) | (F.sum("n_bytes") >= max_bytes)).alias(
            "oversized"
        ),
        (F.max("n_rows") > _OVERSIZED_CONVERSATION_PARTS * max_turns).alias("crowded"),
    )
    block = struct(
        when(col("crowded"), turn).otherwise(turn_range).alias("turn"),
        when(col("crowded"), array("role", substring("text", 1, _ROUTING_CHARS))).alias(
            "tie"
        ),
    )
    flagged = df.join(
        materialize(flags.where("oversized")),
        col("conv_id").eqNullSafe(col("long_id")),
        "left",
    )
    return flagged.select(*df.columns, when(col("oversized"), block).alias("block"))


def _render_conversations(conversations: pa.Array, template: ChatTemplate) -> list:
    turns = conversations.flatten()
    n_turns = pc.list_value_length(conversations).to_numpy()
    conv_offsets = lengths_to_offsets(n_turns)
    segments = [
        pa.repeat(template.turn_start, len(turns)),
        template.escape(turns.field("role")),
        pa.repeat(template.text_start, len(turns)),
        template.escape(turns.field("text")),
        pa.repeat(template.turn_end, len(turns)),
    ]
    segments_per_turn = len(segments)
    text_segment_idx = 3

    # A turn's segments are contiguous, so summing the length matrix in row-major order gives the output offsets.
    byte_offsets = lengths_to_offsets(
        np.column_stack([pc.binary_length(segment) for segment in segments])
    )
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for segment_idx, segment in enumerate(segments):
        data, offsets = get_string_buffers(segment)
        shifts = byte_offsets[segment_idx:-1:segments_per_turn] - offsets[:-1]
        output[np.arange(len(data)) + np.repeat(shifts, np.diff(offsets))] = data
    offsets_buffer = pa.py_buffer(byte_offsets[conv_offsets * segments_per_turn])
    formatted = pa.LargeStringArray.from_buffers(
        len(conversations), offsets_buffer, buffer
    )

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments])
    )
    is_trained = np.asarray(
        pc.is_in(turns.field("role"), pa.array(template.trained_roles, pa.string()))
    )
    conv_starts = np.repeat(
        char_offsets[conv_offsets[:-1] * segments_per_turn], n_turns
    )[is_trained]
    loss_segments = np.flatnonzero(is_trained) * segments_per_turn + text_segment_idx
    span_bounds = [
        char_offsets[loss_segments] - conv_starts,
        char_offsets[loss_segments + 1] - conv_starts,
    ]
    spans = pa.StructArray.from_arrays(span_bounds, names=["start", "end"])
    return [
        n_turns,
        formatted,
        pa.ListArray.from_arrays(lengths_to_offsets(is_trained)[conv_offsets], spans),
    ]


def digest_formatted(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and checksum the output of `format_conversations` for round-trip validation against its input.

    Returns, per conversation, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline for each turn),
    ``loss_chars`` and ``loss_sha256`` (of the unescaped text in the loss spans) and ``formatted_chars``. Hashing is
    sequential, so all parts of an oversized conversation are streamed through one task. Other rows are not shuffled.
    """
    oversized = (
        formatted.where(col("part").isNotNull())
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = (
        f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        digests = (
            {"conv_id": conv_id, **_digest_conversation(parts, template)}
            for conv_id, parts in conversations
        )
        while rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    unsplit = formatted.where(col("part").isNull())
    return unsplit.mapInArrow(digest_partition, schema).unionByName(
        oversized.mapInArrow(digest_partition, schema)
    )


def _digest_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    for part in parts:
        formatted = part["formatted"]
        totals["formatted_chars"] += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in part["loss_spans"]:
            text = template.unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            totals["loss_chars"] += len(text)
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
