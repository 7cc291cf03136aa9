"""Learn toxicity log-odds for tokens and their stems from counts, and use them to score texts.

A term is either a whole token, marked with a ``$`` suffix, or a stem: the first 3 to 8 characters of a token.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count_if,
    explode,
    lit,
    log,
    substring,
    when,
)

from hedgerow.llm.batches import (
    dictionary_encode,
    flatten,
    concat_lists,
    lengths_to_offsets,
    split_words,
    with_kernel_columns,
)
from hedgerow.llm.segments import find_maximal_segments
from hedgerow.llm.tables import materialize

_WHOLE_TOKEN_MARKER = "$"
_STEM_LENGTHS = (8, 7, 6, 5, 4, 3)

# Log-likelihood ratio threshold for a single test, without the multiple-testing correction used across all tokens.
_SINGLE_TEST_LLR_THRESHOLD = 3.0

_MIN_TOXIC_COUNT = 3


@dataclass(frozen=True)
class LexiconSettings:
    #: Dirichlet pseudo-count per term, split between the classes in proportion to their sizes.
    prior_count: float = 1.0
    #: Terms with lower log-odds reflect language or topic rather than abuse, and are treated as background.
    min_log_odds: float = 2.0
    #: Limits model size: only this many of the most frequent candidate tokens are used.
    max_tokens: int = 200_000


@dataclass(frozen=True)
class Lexicon:
    """Scores tokens by longest matching term, so stems cover unseen inflections. Log-odds of 0 mark an exception."""

    log_odds: Mapping[str, float]
    #: Score for all other words: log(0.98), assuming one in fifty words of a toxic passage is in the lexicon.
    background: float = -0.02

    def passages(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Return each text's word count and its maximal-scoring segments as word offsets."""
        words, text_indices = split_words(texts)
        distinct_words, word_ids = dictionary_encode(words)
        scores = self._word_scores(distinct_words)[word_ids]
        n_words = np.bincount(text_indices, minlength=len(texts))
        word_offsets = lengths_to_offsets(n_words)
        segments = [[] for _ in range(len(texts))]
        for text_idx in np.unique(text_indices[scores > 0]):
            segments[text_idx] = find_maximal_segments(
                scores[word_offsets[text_idx] : word_offsets[text_idx + 1]]
            )
        return n_words, segments

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        tokens, word_indices = _split_tokens(words)
        prefixes = pa.array(
            {
                term.removesuffix(_WHOLE_TOKEN_MARKER)[: _STEM_LENGTHS[-1]]
                for term in self.log_odds
            },
            tokens.type,
        )
        has_known_prefix = np.asarray(
            pc.is_in(pc.utf8_slice_codeunits(tokens, 0, _STEM_LENGTHS[-1]), prefixes)
        )
        token_scores = list(
            map(
                self._token_score,
                tokens.filter(has_known_prefix).to_numpy(zero_copy_only=False),
            )
        )
        scores = np.bincount(
            word_indices[has_known_prefix], token_scores, minlength=len(words)
        )
        return np.where(scores == 0, self.background, scores)

    def _token_score(self, token: str) -> float:
        for term in (
            token + _WHOLE_TOKEN_MARKER,
            *(token[:length] for length in _STEM_LENGTHS),
        ):
            if term in self.log_odds:
                return self.log_odds[term]
        return 0.0


def learn_lexicons(
    examples: DataFrame, n_folds: int, settings: LexiconSettings
) -> list[Lexicon]:
    """Train one lexicon per held-out fold, then a final one on all folds. Expects ``text, toxic, fold``.

    Tokens are deduplicated within each document, so repeated lines do not inflate the counts.
    """
    tokenized = with_kernel_columns(
        examples, col("text"), _tokenize, "tokens array<string>"
    )
    doc_tokens = tokenized.select(
        "toxic", "fold", explode(array_distinct("tokens")).alias("token")
    )
    fold_counts = [
        array(
            *(
                count_if((col("toxic") == label) & (col("fold") == fold))
                for label in (0, 1)
            )
        )
        for fold in range(n_folds)
    ]
    class_counts = [
        count_if(col("toxic") == 0).alias("clean"),
        count_if(col("toxic") == 1).alias("toxic"),
    ]
    token_counts = materialize(
        doc_tokens.groupBy("token").agg(
            array(*fold_counts).alias("by_fold"), *class_counts
        )
    )

    sum_exprs = (
        F.sum(col("by_fold")[fold][label])
        for fold in range(n_folds)
        for label in (0, 1)
    )
    n_tokens, *sums = token_counts.agg(F.count("*"), *sum_exprs).fillna(0).first()
    totals = np.reshape(sums, (n_folds, 2))
    min_llr = math.log(n_tokens + 1)
    if not totals.sum(axis=0).all():
        return [Lexicon({})] * (n_folds + 1)

    candidates = _filter_candidate_tokens(
        token_counts, totals[:, 1].sum() / totals.sum(), settings.min_log_odds, min_llr
    )
    rows = (
        candidates.orderBy((col("clean") + col("toxic")).desc(), "token")
        .limit(settings.max_tokens)
        .collect()
    )
    counts = np.reshape([row.by_fold for row in rows], (-1, n_folds, 2))
    roots, lexicons = {row.root for row in rows}, []
    for held_out_fold in range(n_folds + 1):
        train_mask = np.arange(n_folds) != held_out_fold
        (clean, toxic), train_counts = totals[train_mask].sum(axis=0), counts[
            :, train_mask
        ].sum(axis=1)
        term_counts = {
            row.token + _WHOLE_TOKEN_MARKER: pair
            for row, pair in zip(rows, train_counts)
            if pair.any() and clean and toxic
        }
        lexicons.append(
            Lexicon(
                _select_terms(
                    term_counts, roots, toxic / max(toxic + clean, 1), min_llr, settings
                )
            )
        )
    return lexicons


def _filter_candidate_tokens(
    tokens: DataFrame, base_rate: float, min_log_odds: float, min_llr: float
) -> DataFrame:
    """Keep tokens with a term that reaches half of both thresholds, adding the shortest such term as ``root``."""
    token_terms = array(
        concat("token", lit(_WHOLE_TOKEN_MARKER)),
        *(substring("token", 1, n) for n in _STEM_LENGTHS),
    )
    with_terms = tokens.withColumn("term", explode(array_distinct(token_terms)))
    toxic, clean = F.sum("toxic"), F.sum("clean")
    llr = sum(
        when(count > 0, count * log(count / (toxic + clean) / expected)).otherwise(0)
        for count, expected in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    is_candidate = (
        toxic * (1 - base_rate) >= clean * base_rate * math.exp(min_log_odds / 2)
    ) & (llr >= min_llr / 2)
    candidates = materialize(
        with_terms.groupBy("term").agg(is_candidate.alias("leans")).filter("leans")
    )
    return (
        with_terms.join(candidates, "term", "left_semi")
        .groupBy(*tokens.columns)
        .agg(F.min("term").alias("root"))
    )


def _select_terms(
    counts: Mapping[str, np.ndarray],
    roots: set[str],
    base_rate: float,
    min_llr: float,
    settings: LexiconSettings,
) -> dict[str, float]:
    """Select terms by their clean and toxic counts, backing off from whole tokens to their ``roots``.

    Terms that are significantly toxic or clean keep their counts. All others are pooled into the next shorter stem,
    so rare inflections accumulate evidence without "tra" being flagged because of "trash". A toxic term propagates a
    count of one, so a stem with many toxic forms still accumulates evidence.
    """
    threshold_rate = (
        1 / (1 + (1 - base_rate) / (base_rate * math.exp(settings.min_log_odds)))
        if base_rate
        else 0
    )
    toxic_terms = {}
    clean_terms = []
    toxic_prefixes = set()
    stems = {length: defaultdict(int) for length in _STEM_LENGTHS}
    for level in (counts, *stems.values()):
        for term, pair in level.items():
            clean, toxic = pair.tolist()
            log_odds = math.log(
                (toxic / base_rate + settings.prior_count)
                / (clean / (1 - base_rate) + settings.prior_count)
            )
            required_llr = (
                _SINGLE_TEST_LLR_THRESHOLD if term in toxic_prefixes else min_llr
            )
            meets_min_odds = log_odds >= settings.min_log_odds
            if (
                meets_min_odds
                and toxic >= _MIN_TOXIC_COUNT
                and _log_likelihood_ratio(clean, toxic, base_rate) >= required_llr
            ):
                toxic_terms[term], pair = log_odds, np.array([0, 1])
                toxic_prefixes.update(term[:length] for length in _STEM_LENGTHS)
            elif (
                not meets_min_odds
                and _log_likelihood_ratio(clean, toxic, threshold_rate)
                >= _SINGLE_TEST_LLR_THRESHOLD
            ):
                clean_terms.append(term)
                continue
            if (
                term not in roots
                and len(stem := term[:-1][: _STEM_LENGTHS[0]]) in stems
            ):
                stems[len(stem)][stem] += pair
    exceptions = (
        term
        for term in clean_terms
        if any(term[:length] in toxic_terms for length in _STEM_LENGTHS)
    )
    return dict.fromkeys(exceptions, 0.0) | toxic_terms


def _log_likelihood_ratio(clean: int, toxic: int, expected_rate: float) -> float:
    """Return the log-likelihood ratio of the observed toxic rate against ``expected_rate``."""
    pairs = ((toxic, expected_rate), (clean, 1 - expected_rate))
    return sum(
        count * math.log(count / (toxic + clean) / expected)
        for count, expected in pairs
        if count
    )


def _split_tokens(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split words into lowercase alphanumeric tokens, returning the tokens and their parent word indices."""
    return flatten(pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+"))


def _tokenize(texts: pa.Array) -> list[pa.Array]:
    words, text_indices = split_words(texts)
    distinct_words, word_ids = dictionary_encode(words)
    tokens, word_indices = _split_tokens(distinct_words)
    word_tokens = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(word_indices, minlength=len(distinct_words))),
        tokens,
    )
    return [
        concat_lists(
            word_tokens.take(word_ids),
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
        )
    ]
