"""Secret detection with regex rules and character-level Markov models, running entirely in the JVM.

The models distinguish random strings from identifiers.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    broadcast,
    col,
    concat,
    conv,
    date_from_unix_date,
    explode,
    initcap,
    instr,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from hedgerow.llm.expressions import bind, array_literal, normalize_text
from hedgerow.llm.spans import find_matches, redact, sort_spans, span
from hedgerow.llm.tables import sample_by_id

#: Span kinds detected by the regex rules. The Markov models add the kind ``random``.
RULE_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
_HEX = "[0-9a-f]{32,}"

# Token characters, grouped by class. Bigrams unseen in training back off to class-level transition probabilities.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/",
    "_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# Weight of the class-level backoff, as a bigram pseudocount.
_FALLBACK_COUNT = 200

# A first-order chain has one character of context, so it cannot recognize separator lines or padding that just repeat
# a few characters.
_MIN_DISTINCT_CHARACTERS = 6

# Words that are common in identifiers but may be missing from a prose corpus.
_CODE_WORDS = """
    abstract access account action adapter address application array async attribute authentication backup base batch
    binary block buffer builder button cache callback change check class client column command component config
    connection constant container content context controller convert count create current customer data database debug
    default delete dependency device directory display document download dynamic element enable engine entry environment
    error event exception execute export extension factory field file filter find format function generate get global
    graph group handler header helper http image import index initialize input instance interface item job json key
    layout length library limit list listener load local lock logger main manager map max message method model module
    name network node notification number object offset option order output package parameter parser path payload pool
    process product project property provider proxy public query queue reader record refresh register remove request
    resource response result retry row schema search security select server service session set settings size socket
    source start state status storage stream string system table target task template test thread timeout transaction
    type update upload url user util validate value variable version view widget window worker wrapper writer zone
""".split()


@dataclass(frozen=True)
class MarkovScorer:
    """Scores tokens using the log-likelihood ratio (random string vs. identifier) of each character transition."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        lookup = array_literal(self.log_ratios, "double")
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, transition: acc + lookup[transition],
        )


def train_markov_scorer(samples: DataFrame) -> MarkovScorer:
    """Fit one first-order Markov chain per label on ``text, is_secret`` rows. Only bigram counts are collected.

    Rows containing a null and characters outside the token alphabet are ignored. If either label has no samples, all
    log ratios are 0, so only the regex rules produce matches.
    """
    tokens = samples.filter(col("is_secret").isNotNull()).select(
        col("is_secret").cast("int").alias("label"),
        explode(
            regexp_extract_all(normalize_text(), lit(f"{_TOKEN_CHARACTER}+"), 0)
        ).alias("token"),
    )
    counts = np.zeros((2, len(_ALPHABET) ** 2))
    transitions = tokens.select(
        "label", explode(_transition_indices(col("token"))).alias("step")
    )
    for label, transition, count in (
        transitions.groupBy("label", "step").count().collect()
    ):
        counts[label, transition] = count
    non_secret_log_probs, secret_log_probs = map(
        _log_transition_matrix, counts.reshape(2, len(_ALPHABET), -1)
    )
    log_ratios = (secret_log_probs - non_secret_log_probs) * counts.any(axis=1).all()
    return MarkovScorer(tuple(log_ratios.round(4).ravel().tolist()))


def generate_training_samples(
    docs: DataFrame, max_docs: int = 2000, samples_per_kind: int = 20_000
) -> DataFrame:
    """Generate synthetic ``text, is_secret`` training rows for use when no labelled secrets are available.

    Positive samples are hashes in common encodings. Negative samples are dates and identifiers in common naming styles.
    Identifiers are built from programming terms and from the words of up to ``max_docs`` documents, so that long words
    in the corpus are not flagged.
    """
    ids = docs.sparkSession.range(samples_per_kind)
    code_words = split(lit(" ".join(_CODE_WORDS)), " ")
    synthetic_words = ids.select(
        array(*(_choose_by_hash(code_words, col("id"), n) for n in range(3))).alias(
            "words"
        )
    )

    sampled_doc_ids = broadcast(sample_by_id(docs.select("doc_id"), max_docs))
    phrase_pattern = (
        r"(?<![\w+/=-])[A-Za-z][a-z]{1,39}+(?:\x20[a-z]{2,40}+){0,2}(?![\w+/=-])"
    )
    phrases = docs.join(sampled_doc_ids, "doc_id", "left_semi").select(
        explode(regexp_extract_all(normalize_text(), lit(phrase_pattern), 0)).alias(
            "phrase"
        )
    )
    sampled_phrases = (
        phrases.distinct().orderBy(xxhash64("phrase"), "phrase").limit(samples_per_kind)
    )
    word_lists = synthetic_words.unionByName(
        sampled_phrases.select(split(lower("phrase"), " ").alias("words"))
    )

    identifiers = word_lists.select(_generate_identifier(col("words")).alias("text"))
    days = docs.sparkSession.range(0, samples_per_kind, 20)
    dates = days.select(date_from_unix_date(col("id").cast("int")).cast("string"))
    negatives = identifiers.union(dates).withColumn("is_secret", lit(False))
    positives = ids.select(
        _generate_secret(col("id")).alias("text"), lit(True).alias("is_secret")
    )
    return negatives.unionByName(positives)


def find_secrets(
    docs: DataFrame,
    scorer: MarkovScorer,
    min_length: int = 16,
    min_log_ratio: float = 12.0,
) -> DataFrame:
    """Append the secret spans found in each full ``text`` as ``secrets``, replacing any column of that name.

    Regex rules match password, secret, token or API key assignments with values of 8 or more characters, access key IDs,
    and runs of 32 or more hex digits. The Markov models flag any other token of at least ``min_length`` characters whose
    log-likelihood ratio is at least ``min_log_ratio``. Spans may overlap. They are sorted by start offset, with ties
    broken by kind in the order listed here.

    Null or empty text has no spans. Rows are scanned independently without a shuffle, so duplicate rows are preserved,
    other columns may be null, and empty input gives empty output.
    """
    return docs.withColumn("secrets", _secret_spans(scorer, min_length, min_log_ratio))


def redact_secrets(
    docs: DataFrame,
    scorer: MarkovScorer,
    min_length: int = 16,
    min_log_ratio: float = 12.0,
) -> DataFrame:
    """Replace the spans that `find_secrets` detects in ``text`` with ``[REDACTED]``. Null text stays null."""
    return docs.withColumn(
        "text", redact(col("text"), _secret_spans(scorer, min_length, min_log_ratio))
    )


def _secret_spans(
    scorer: MarkovScorer, min_length: int, min_log_ratio: float
) -> Column:
    kinds = lit([*RULE_KINDS, "random"])

    def looks_random(token: Column) -> Column:
        has_enough_distinct_chars = (
            size(array_distinct(split(token, ""))) >= _MIN_DISTINCT_CHARACTERS
        )
        matches_rule = token.rlike(f"^(?:{_ACCESS_KEY}|{_HEX})$")
        return (
            ~matches_rule
            & (scorer.log_likelihood_ratio(token) >= min_log_ratio)
            & has_enough_distinct_chars
        )

    def scan(text: Column) -> Column:
        def find_spans(
            kind: str,
            pattern: str,
            predicate: Callable[[Column], Column] = lambda _: lit(True),
        ) -> Column:
            matches = F.filter(
                find_matches(text, pattern), lambda match: predicate(match["value"])
            )
            return transform(
                matches, lambda match: span(lit(kind), match, lit(kind in RULE_KINDS))
            )

        return concat(
            find_spans(
                "assign",
                _ASSIGNMENT,
                lambda value: length(regexp_extract(value, _ASSIGNMENT, 2)) >= 8,
            ),
            find_spans("access", _ACCESS_KEY),
            find_spans("hex", _HEX),
            find_spans("random", f"{_TOKEN_CHARACTER}{{{min_length},}}", looks_random),
        )

    return sort_spans(
        bind(normalize_text(), scan),
        lambda s: [s["start"], array_position(kinds, s["kind"])],
    )


def _transition_indices(token: Column) -> Column:
    """Return the index of each of the token's character bigrams in the flattened transition matrix."""

    def encode_bigrams(codes: Column) -> Column:
        return transform(
            F.slice(codes, 2, size(codes)),
            lambda code, i: codes[i] * len(_ALPHABET) + code,
        )

    return bind(
        transform(split(token, ""), lambda char: instr(lit(_ALPHABET), char) - 1),
        encode_bigrams,
    )


def _log_transition_matrix(counts: np.ndarray) -> np.ndarray:
    in_class = np.array(
        [[char in members for members in _CHARACTER_CLASSES] for char in _ALPHABET],
        float,
    )
    class_counts = in_class.T @ counts @ in_class + 1
    fallback = (
        in_class
        @ (class_counts / class_counts.sum(axis=1, keepdims=True))
        @ (in_class / in_class.sum(axis=0)).T
    )
    smoothed = counts + _FALLBACK_COUNT * fallback
    return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))


def _choose_by_hash(options: Column, key: Column, salt: int) -> Column:
    return options[pmod(xxhash64(lit(salt), key), size(options))]


def _generate_identifier(words: Column) -> Column:
    """Join the words in a common naming style, occasionally adding a numeric suffix."""
    pascal = replace(initcap(array_join(words, " ")), lit(" "))
    camel = concat(words[0], substr(pascal, length(words[0]) + 1))
    joined = [array_join(words, separator) for separator in ("", "_", "-", "/")]
    styles = array(pascal, camel, *joined, upper(joined[0]), upper(joined[1]))
    number = substring(
        F.abs(F.hash(words).cast("long")).cast("string"),
        2,
        _choose_by_hash(lit([1, 2, 4, 8]), words, 3),
    )
    suffixes = array(
        *[lit("")] * 12,
        *(concat(lit(prefix), number) for prefix in ("", "_", "-", "/", "_v")),
    )
    return concat(
        _choose_by_hash(styles, words, 4), _choose_by_hash(suffixes, words, 5)
    )


def _generate_secret(key: Column) -> Column:
    """Return a hash of the key encoded as hex, Base64 (standard or URL-safe), Base62 or Base36."""
    digest = sha2(key.cast("string"), 256)
    base64 = F.base64(unhex(digest))
    hexadecimal = substring(digest, 1, 40)
    base36 = concat(
        *(conv(substring(digest, start, 15), 16, 36) for start in (1, 16, 31))
    )
    url_safe = translate(base64, "+/", "-_")
    base62 = translate(base64, "+/", "")
    return _choose_by_hash(
        array(
            hexadecimal,
            upper(hexadecimal),
            base64,
            url_safe,
            base62,
            base36,
            lower(base36),
        ),
        key,
        6,
    )
