"""Helpers for running NumPy kernels over Arrow columns in size-bounded slices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hedgerow.llm.expressions import quoted

Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]

# A kernel's intermediate arrays can be tens of times larger than its input.
_SLICE_BYTES = 1 << 20

# Matches Spark's xxhash64 seed, so shingle hashes can be reproduced in SQL.
_SHINGLE_SEED = 42


def with_kernel_columns(
    df: DataFrame, input_col: Column, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to ``input_col`` and append the columns in ``schema``, replacing any with the same name.

    Only ``input_col`` is serialized to Python. Each kernel call receives at most 1 MiB, or a single larger value.
    """
    output_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_type))

    @arrow_udf(output_type)
    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in _iter_slices(batch):
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(kernel(values), arrow_fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)
            # Python workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()

    passthrough_cols = map(quoted, df.drop(*output_type.names).columns)
    # Wrap the UDF in a generator so it runs once, however many downstream filters and projections use its output.
    return df.select(*passthrough_cols, inline(array(run_kernel(input_col))))


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    if len(values) > 1 and values.nbytes > _SLICE_BYTES:
        yield from _iter_slices(values[: len(values) // 2])
        yield from _iter_slices(values[len(values) // 2 :])
    elif len(values):
        yield values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' UTF-8 bytes and the offsets into that view."""
    _, offsets_buffer, data = strings.buffers()
    dtype = np.int64 if pa.types.is_large_string(strings.type) else np.int32
    offsets = np.frombuffer(offsets_buffer, dtype)[
        strings.offset : strings.offset + len(strings) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array, returning its non-empty strings and their parent list indices."""
    strings = lists.flatten()
    parent_indices = pc.list_parent_indices(lists)
    is_non_empty = pc.not_equal(strings, "")
    return strings.filter(is_non_empty), parent_indices.filter(is_non_empty).to_numpy()


def concat_lists(lists: pa.Array, offsets: pa.Array | np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the words and each word's text index."""
    return flatten(pc.ascii_split_whitespace(texts))


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash and text index of each shingle of ``shingle_words`` words.

    Words are ASCII-lowercased and joined by spaces. A shorter text yields one shingle, or none if it has no words.
    """
    words, text_indices = split_words(pc.ascii_lower(texts))
    word_bytes, offsets = get_string_buffers(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    text_offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    starts = np.arange(len(words))
    ends = np.minimum(starts + shingle_words, text_offsets[text_indices + 1])
    is_shingle = (ends - starts == shingle_words) | (
        starts == text_offsets[text_indices]
    )
    slices = map(
        slice,
        offsets[starts[is_shingle]].tolist(),
        (offsets[ends[is_shingle]] - 1).tolist(),
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(word_bytes.tobytes().__getitem__, slices),
        repeat(_SHINGLE_SEED),
    )
    return (
        np.fromiter(hashes, np.uint64, np.count_nonzero(is_shingle)),
        text_indices[is_shingle],
    )
