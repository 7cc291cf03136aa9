"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary, vectorized over contiguous rank arrays."""

import heapq
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hedgerow.llm.batches import (
    dictionary_encode,
    concat_lists,
    lengths_to_offsets,
    get_string_buffers,
    with_kernel_columns,
)
from hedgerow.llm.expressions import normalize_text
from hedgerow.llm.pretokenize import (
    BYTE_TO_UNICODE,
    SPECIAL_TOKEN_MARKER,
    WordSplitter,
    split_at_spaces,
    unspell,
)

# Rescanning a word's ranks for each merge is quadratic, so longer words use an equivalent heap-based algorithm.
_SHORT_WORD_BYTES = 96

_DELETED = -1


class BpeTokenizer:
    """Byte-level BPE tokenizer loaded from a ``tokenizer.json`` file, with an optional end-of-word suffix."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._splitter = WordSplitter(spec)

        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._byte_ids = np.array([vocabulary[byte] for byte in BYTE_TO_UNICODE])
        self._last_byte_ids = np.array(
            [vocabulary[byte + suffix] for byte in BYTE_TO_UNICODE]
        )
        self._special_ids = {
            SPECIAL_TOKEN_MARKER + token["content"].encode(): token["id"]
            for token in spec["added_tokens"]
        }

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        self._no_merge = len(merges)

        # If no decoder is configured, tokens decode to their vocabulary strings joined by spaces.
        self._separator, token_to_bytes = (
            (b"", unspell) if decoder else (b" ", str.encode)
        )
        tokens = {
            token_id: token_to_bytes(token) for token, token_id in vocabulary.items()
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._tokens = pa.array(
            map(tokens.get, range(max(tokens) + 1)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Chunks and words are deduplicated so each is processed once."""
        chunks, text_offsets = split_at_spaces(texts)
        distinct_chunks, chunk_ids = dictionary_encode(chunks)
        chunk_words = self._splitter.split(distinct_chunks)
        distinct_words, word_ids = dictionary_encode(chunk_words.flatten())
        chunk_tokens = concat_lists(
            self._encode_words(distinct_words).take(word_ids), chunk_words.offsets
        )
        return concat_lists(chunk_tokens.take(chunk_ids), text_offsets)

    def decode(self, token_ids: pa.Array) -> list[str]:
        """Decode each list of token ids to text, skipping null and out-of-vocabulary ids."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(np.asarray(tokens.is_valid()))[
            lengths_to_offsets(pc.list_value_length(token_ids).fill_null(0))
        ]
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        texts = pc.binary_join(
            token_lists, pa.scalar(self._separator, pa.large_binary())
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as a list of token ids. While merging, a token's id is stored at its first byte's index."""
        data, offsets = get_string_buffers(words)
        starts, ends = offsets[:-1], offsets[1:]
        ids = self._byte_ids[data]
        ids[ends - 1] = self._last_byte_ids[data[ends - 1]]

        is_special = data[starts] == SPECIAL_TOKEN_MARKER[0]
        is_short = ends - starts <= _SHORT_WORD_BYTES
        self._merge_short_words(
            ids, starts[is_short & ~is_special], (ends - starts)[is_short & ~is_special]
        )
        for word_idx in np.flatnonzero(~is_short & ~is_special):
            ids[starts[word_idx] : ends[word_idx]] = self._merge_long_word(
                ids[starts[word_idx] : ends[word_idx]]
            )
        for word_idx in np.flatnonzero(is_special):
            ids[starts[word_idx] : ends[word_idx]] = _DELETED
            ids[starts[word_idx]] = self._special_ids[words[word_idx].as_py()]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(ids != _DELETED)[offsets],
            ids[ids != _DELETED].astype(np.int32),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left << 32 | right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks < 0, self._no_merge, ranks)

    def _merge_short_words(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges in place. Each word has a row of token boundaries and a row of adjacent-pair ranks.

        Each iteration merges the lowest-ranked pair in every row and recomputes the two neighbouring ranks. The rows
        shrink by one token, and words of the new length are then added to the batch, so no padding is needed.
        """
        max_width = lengths.max(initial=0)
        boundaries, ranks = np.empty((2, 0, max_width), np.int32)
        for width in range(max_width, 1, -1):
            new_boundaries = starts[lengths == width, None] + np.arange(width)
            new_ranks = np.full(new_boundaries.shape, self._no_merge)
            new_ranks[:, :-1] = self._ranks(
                ids[new_boundaries[:, :-1]], ids[new_boundaries[:, 1:]]
            )
            boundaries = np.concatenate([boundaries, new_boundaries], dtype=np.int32)
            ranks = np.concatenate([ranks, new_ranks], dtype=np.int32)

            merge_pos = ranks.argmin(axis=1)
            active_rows = np.flatnonzero(
                ranks[np.arange(len(merge_pos)), merge_pos] < self._no_merge
            )
            merge_pos = merge_pos[active_rows]
            ids[boundaries[active_rows, merge_pos]] = self._merged_ids[
                ranks[active_rows, merge_pos]
            ]
            ids[boundaries[active_rows, merge_pos + 1]] = _DELETED

            keep_mask = np.zeros(ranks.shape, bool)
            keep_mask[active_rows] = True
            keep_mask[active_rows, merge_pos + 1] = False
            boundaries = boundaries[keep_mask].reshape(-1, width - 1)
            ranks = ranks[keep_mask].reshape(-1, width - 1)
            ranks[:, -1] = self._no_merge
            for neighbour_pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero(
                    (neighbour_pos >= 0) & (neighbour_pos < width - 2)
                )
                pos = neighbour_pos[rows]
                ranks[rows, pos] = self._ranks(
                    ids[boundaries[rows, pos]], ids[boundaries[rows, pos + 1]]
                )

    def _merge_long_word(self, byte_ids: np.ndarray) -> list[int]:
        ids = byte_ids.tolist()
        ranks = [*self._ranks(byte_ids[:-1], byte_ids[1:]).tolist(), self._no_merge]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank < self._no_merge
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], ranks[right] = (
                int(self._merged_ids[rank]),
                _DELETED,
                self._no_merge,
            )
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                ranks[left] = self._no_merge
                if (
                    left >= 0
                    and next_pos[left] < len(ids)
                    and (pair := ids[left] << 32 | ids[next_pos[left]]) in self._pairs
                ):
                    ranks[left] = self._pairs.get_loc(pair)
                    heapq.heappush(heap, (ranks[left], left))
        return ids


def encode_texts(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Tokenize each full ``text`` into ``token_ids``, replacing any column of that name. Requires no shuffle.

    Special tokens are not added, but any that appear in the text map to their ids. Null and empty texts yield no
    tokens. Rank ties are merged leftmost first. Rows are encoded independently, so duplicates are preserved, other
    columns may be null, and empty input yields empty output.
    """
    return with_kernel_columns(
        docs,
        normalize_text(),
        lambda texts: [tokenizer.encode(texts)],
        "token_ids array<int>",
    )


def decode_tokens(encoded: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing any column of that name.

    Null and empty lists yield an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return with_kernel_columns(
        encoded, col("token_ids"), lambda ids: [tokenizer.decode(ids)], "decoded string"
    )


def encode_and_decode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Fuse `encode_texts` and `decode_tokens` so each task uses one Python worker instead of two."""

    def round_trip(texts: pa.Array) -> list:
        token_ids = tokenizer.encode(texts)
        return [token_ids, tokenizer.decode(token_ids)]

    return with_kernel_columns(
        docs, normalize_text(), round_trip, "token_ids array<int>, decoded string"
    )
