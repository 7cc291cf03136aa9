import json
import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hedgerow.llm.bpe import (
    BpeTokenizer,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_in_id_order, prose

FRAGMENTS = [
    *"a e th ing The 's 'LL ' . !! 12 ß İ Σ é e\u0301 \u0323 漢 😀 \u00a0 \u2003 \u2028 \x85 \x1f \x00 </w>".split(
        " "
    ),
    *[" ", " ", "  ", "\n", "\t", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = str(Path(os.environ["TOKENIZER_DIR"]) / request.param)
    return BpeTokenizer(path), Tokenizer.from_file(path)


def assert_tokenizers_match(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids) == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_matches_reference_on_random_edge_case_fragments(both):
    rng = random.Random(1)
    assert_tokenizers_match(
        both, ["".join(rng.choices(FRAGMENTS, k=n % 25)) for n in range(5000)]
    )


def test_matches_reference_across_unicode_planes(both):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    assert_tokenizers_match(
        both, [f"a{chr(code)}\u0323! {chr(code)}{chr(code)}  b" for code in code_points]
    )


def test_matches_reference_on_short_and_long_words(both):
    letters = prose(1, 30_000).replace(" ", "")
    assert_tokenizers_match(
        both,
        [
            *(letters[:n] for n in range(130)),
            *("a" * n for n in range(130)),
            letters,
            "=" * 50_001,
        ],
    )


def test_matches_reference_on_empty_and_whitespace_texts(both):
    assert_tokenizers_match(both, [""])
    assert_tokenizers_match(both, [" ", "\n"])


def test_encodes_and_decodes_edge_case_rows_in_spark(spark, both):
    tokenizer, reference = both
    texts = [*EDGE_CASE_TEXTS, "same", "same", prose(2, 200_000)]
    docs = documents(spark, texts, token_ids=texts, decoded=texts)
    rows = collect_in_id_order(decode_tokens(encode_texts(docs, tokenizer), tokenizer))
    assert collect_in_id_order(encode_and_decode(docs, tokenizer)) == rows
    for text, row in zip(texts, rows, strict=True):
        assert (
            row.token_ids == reference.encode(text or "", add_special_tokens=False).ids
        )
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)
    assert (
        decode_tokens(encode_texts(docs.limit(0), tokenizer), tokenizer).collect() == []
    )


def test_unknown_and_null_ids_are_skipped(spark, both):
    tokenizer, reference = both
    ids_df = spark.createDataFrame(
        [(0, None), (1, [64, None, -1, 10**6, 127])],
        "doc_id long, token_ids array<int>",
    )
    assert [
        row.decoded for row in collect_in_id_order(decode_tokens(ids_df, tokenizer))
    ] == ["", reference.decode([64, 127])]


def test_rejects_unsupported_normalizer(tmp_path):
    spec = json.loads(
        (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "StripAccents"}})
    )
    with pytest.raises(ValueError, match="normalizer"):
        BpeTokenizer(str(tmp_path / "other.json"))
