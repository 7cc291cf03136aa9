"""Quality filters based on the fraction of a text covered by repeated word n-grams and duplicate lines."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from hedgerow.llm.batches import (
    dictionary_encode,
    flatten,
    split_words,
    with_kernel_columns,
)
from hedgerow.llm.expressions import normalize_text

_SYMBOL = "[#*$%&|<>]"
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filters. Coverage is a fraction of the characters in a text's words."""

    min_words: int = 50
    #: Maximum percentage of words that fall within repeated trigrams.
    max_repeat_percent: int = 50
    #: Maximum coverage by lines that duplicate an earlier line.
    max_line_coverage: float = 0.2
    #: Pairs of (n, maximum coverage by repeated n-grams). First occurrences count, so a passage that makes up 10% of
    #: a text and appears twice gives 0.2.
    max_ngram_coverage: tuple[tuple[int, float], ...] = (
        (4, 0.4),
        (5, 0.3),
        (6, 0.28),
        (8, 0.24),
        (10, 0.2),
    )

    def __post_init__(self):
        if any(n < 1 for n, _ in self.max_ngram_coverage):
            raise ValueError("an n-gram has at least one word")


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics for each full ``text`` and check them against the rules. Requires no shuffle.

    Appends these columns, replacing any of the same name:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``, the number of lines that contain a word and duplicate an earlier line, and their ``line_coverage``;
    - ``n_repeat_words``, the number of words within trigrams that occur more than once;
    - ``coverage_<n>`` for each n-gram length in the rules;
    - ``base_failed`` (too short, or too many repeated words), ``failed_rules`` and ``kept``.

    Null or empty text gets zero for every metric and fails as too short. Rows are evaluated independently, so duplicate
    rows get the same result, other columns may be null, and empty input gives empty output. Thresholds are inclusive:
    a value equal to its threshold passes.
    """
    lengths = sorted({n for n, _ in rules.max_ngram_coverage})
    count_fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    schema = ", ".join(
        [
            count_fields,
            "line_coverage double",
            *(f"coverage_{n} double" for n in lengths),
        ]
    )
    metrics_df = with_kernel_columns(
        docs,
        normalize_text(),
        partial(_compute_repetition_metrics, lengths=lengths),
        schema,
    )

    failure_conditions: dict[str, Column] = {
        "too_short": col("n_words") < rules.min_words,
        "repeated_words": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * col("n_words"),
        "repeated_lines": col("line_coverage") > rules.max_line_coverage,
        **{
            f"repeated_{n}grams": col(f"coverage_{n}") > limit
            for n, limit in rules.max_ngram_coverage
        },
    }
    failed_rules = array_compact(
        array(
            *(when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    base_failed = failure_conditions["too_short"] | failure_conditions["repeated_words"]
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "failed_rules": failed_rules,
            "kept": size(failed_rules) == 0,
        }
    )


def _compute_repetition_metrics(texts: pa.Array, lengths: list[int]) -> list:
    lines, line_to_doc = flatten(pc.split_pattern(texts, "\n"))
    words, word_to_line = split_words(lines)
    word_to_doc = line_to_doc[word_to_line]
    word_chars = pc.utf8_length(words).to_numpy()

    def sum_by_doc(
        doc_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices, weights, minlength=len(texts)).astype(np.int64)

    doc_chars = sum_by_doc(word_to_doc, word_chars)

    def compute_coverage(word_mask: np.ndarray) -> np.ndarray:
        return sum_by_doc(word_to_doc[word_mask], word_chars[word_mask]) / np.maximum(
            doc_chars, 1
        )

    _, first_occurrences = np.unique(
        line_to_doc * len(lines) + dictionary_encode(lines)[1], return_index=True
    )
    is_duplicate_line = np.bincount(word_to_line, minlength=len(lines)) > 0
    is_duplicate_line[first_occurrences] = False

    coverage_masks = {}
    for n, starts in _find_repeated_ngrams(words, word_to_doc, max([3, *lengths])):
        if n == 3 or n in lengths:
            coverage_masks[n] = np.zeros(len(words), bool)
            for offset in range(n):
                coverage_masks[n][starts + offset] = True

    return [
        sum_by_doc(word_to_doc),
        doc_chars,
        pc.count_substring_regex(texts, _SYMBOL),
        sum_by_doc(line_to_doc[is_duplicate_line]),
        sum_by_doc(word_to_doc[coverage_masks[3]]),
        compute_coverage(is_duplicate_line[word_to_line]),
        *(compute_coverage(coverage_masks[n]) for n in lengths),
    ]


def _find_repeated_ngrams(
    words: pa.Array, word_to_doc: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each n up to ``max_n``, yield n and the start positions of n-grams that repeat within their document.

    Each n-gram's 64-bit polynomial rolling hash extends the hash of its first n - 1 words. Only repeated prefixes are
    extended, so longer n-grams add little cost. Hashes are seeded per document to avoid matches across documents.
    """
    vocabulary, word_ids = dictionary_encode(words)
    rng = np.random.default_rng(0)
    word_hashes = rng.integers(1 << 64, size=len(vocabulary), dtype=np.uint64)[word_ids]
    hashes = rng.integers(
        1 << 64, size=word_to_doc.max(initial=0) + 1, dtype=np.uint64
    )[word_to_doc]
    starts = np.arange(len(words))
    remaining_words = np.cumsum(np.bincount(word_to_doc))[word_to_doc] - starts
    for n in range(1, max_n + 1):
        in_bounds = remaining_words[starts] >= n
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _HASH_BASE + word_hashes[starts + n - 1]
        _, group_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_repeated = counts[group_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts
