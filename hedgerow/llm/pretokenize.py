"""Pre-tokenize text into words for BPE, as configured by a ``tokenizer.json`` file."""

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from hedgerow.llm.batches import get_string_buffers

#: Prefix that marks a word as a special token. This byte never occurs in valid UTF-8.
SPECIAL_TOKEN_MARKER = b"\xff"

# Byte-level vocabularies map printable bytes to their Latin-1 characters, and the rest, in order, to U+0100 onwards.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = [
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]
_UNICODE_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(BYTE_TO_UNICODE)
}

# The built-in split pattern of the ByteLevel pre-tokenizer.
_BYTE_LEVEL_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Matches anything but Latin, Greek, Cyrillic and general punctuation, which are stable across recent Unicode versions.
_VERSION_DEPENDENT = r"[^\x{1}-\x{52F}\x{2000}-\x{206F}]"

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()],
)


def unspell(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that ends a whitespace run. Return the chunks and each text's offset into them.

    No word crosses a chunk boundary, so each distinct chunk needs to be encoded only once.
    """
    data, offsets = get_string_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, boundaries.searchsorted(offsets)


class WordSplitter:
    """Applies a tokenizer file's special tokens, normalizer and pre-tokenizer. Unsupported steps raise ValueError."""

    def __init__(self, spec: dict):
        self._normalizers = [
            _build_normalizer(step)
            for step in _flatten_steps(spec["normalizer"], "normalizers")
        ]
        self._word = regex.compile(
            _build_word_pattern(_flatten_steps(spec["pre_tokenizer"], "pretokenizers"))
        )
        for token in spec["added_tokens"]:
            matches_raw_text = not (token["normalized"] and self._normalizers)
            if (
                " " in token["content"]
                or token["single_word"]
                or token["lstrip"]
                or token["rstrip"]
                or not matches_raw_text
            ):
                raise ValueError(f"unsupported added token: {token}")
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._specials = [
            regex.escape(special_token) for special_token in special_tokens
        ]
        steps = {name: spec[name] for name in ("normalizer", "pre_tokenizer")}
        self._steps_json = json.dumps(
            {**steps, "model": {"type": "BPE", "vocab": {}, "merges": []}}
        )

    def split(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's words as a list of byte strings."""
        use_fallback = np.asarray(
            pc.match_substring_regex(
                chunks, "|".join([_VERSION_DEPENDENT, *self._specials])
            )
        )
        words = [
            *self._split_usual(
                chunks.filter(~use_fallback).to_numpy(zero_copy_only=False)
            ),
            *self._split_unusual(
                chunks.filter(use_fallback).to_numpy(zero_copy_only=False)
            ),
        ]
        indices = (
            np.where(
                use_fallback,
                np.count_nonzero(~use_fallback) + np.cumsum(use_fallback),
                np.cumsum(~use_fallback),
            )
            - 1
        )
        return pa.array(words, pa.list_(pa.binary())).take(indices)

    def _split_usual(self, chunks: np.ndarray) -> Iterator[list[str]]:
        normalized = reduce(
            lambda text, normalize: normalize(text),
            self._normalizers,
            "\0".join(chunks),
        )
        return map(self._word.findall, normalized.split("\0")[: len(chunks)])

    def _split_unusual(self, chunks: np.ndarray) -> Iterator[list[bytes]]:
        """Split chunks containing special tokens or characters that require the Unicode tables in `tokenizers`."""
        tokenizer = Tokenizer.from_str(self._steps_json)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        special_token_pattern = regex.compile(f"({'|'.join(self._specials) or '(?!)'})")
        for chunk in chunks:
            words = []
            for position, piece in enumerate(special_token_pattern.split(chunk)):
                if position % 2:
                    words.append(SPECIAL_TOKEN_MARKER + piece.encode())
                else:
                    words.extend(
                        unspell(word)
                        for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                            normalize(piece)
                        )
                    )
            yield words


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    if step is None:
        return []
    return (
        [
            leaf
            for child in step[children_key]
            for leaf in _flatten_steps(child, children_key)
        ]
        if children_key in step
        else [step]
    )


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # This step lowercases each character independently, so a capital sigma never becomes a word-final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(regex.compile(r"\s+").sub, " ")
    raise ValueError(f"unsupported normalizer: {step}")


def _build_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_WORD
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
