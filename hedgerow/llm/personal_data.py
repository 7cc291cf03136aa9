"""Detect personal data (PII) by weak supervision. Text stays in the JVM; only two small count tables are collected.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. Expectation-maximisation
estimates each labeler's reliability from the votes across the corpus. The resulting soft labels train the final
classifier, which also uses a span's shape and context words, so it generalizes to spans where every labeler abstains.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    concat,
    exp,
    explode,
    greatest,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    transform,
    when,
)

from hedgerow.llm.expressions import bind, array_literal, prefix_scan, normalize_text
from hedgerow.llm.personal_labelers import DETECTORS, KINDS, LABELERS, Detector
from hedgerow.llm.spans import find_matches, redact, sort_spans, span
from hedgerow.llm.tables import materialize

# Prior on labeler accuracy, as pseudocounts: 18 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 18, 20
_ACCURACY_RANGE = (0.55, 0.99)

# Log-odds for a span with no votes. The patterns are permissive, so most matches without votes are false positives.
_PRIOR_LOG_ODDS = -1.5

_FEATURES_PER_KIND = 1024

# Smooth each feature with this many pseudo-observations at the prior, so spans with no votes cannot self-reinforce.
_FEATURE_PRIOR_COUNT = 10

# A span's features are strongly correlated, so each one is down-weighted.
_FEATURE_DISCOUNT = 0.5

# Row v holds the signed votes encoded by bitmask v.
_VOTES_BY_PATTERN = np.array(
    [
        [labeler.vote * (mask >> bit & 1) for bit, labeler in enumerate(LABELERS)]
        for mask in range(1 << len(LABELERS))
    ]
)


@dataclass(frozen=True)
class SpanClassifier:
    """Naive Bayes classifier over labeler votes and hashed span features."""

    #: Each labeler's accuracy when it does not abstain, keyed by name.
    reliabilities: dict[str, float]
    feature_weights: tuple[float, ...]

    def log_odds(self, candidate: Column) -> Column:
        weights = array_literal(self.feature_weights, "double")
        vote_log_odds = _vote_log_odds(self.reliabilities)[candidate["votes"]]
        return aggregate(
            candidate["features"],
            vote_log_odds,
            lambda acc, feature: acc + weights[feature],
        )

    def spans(self, candidates: Column) -> Column:
        """Return the candidates that match a rule or have positive log-odds, sorted by kind and then start offset."""
        accepted = F.filter(
            candidates,
            lambda candidate: candidate["by_rule"] | (self.log_odds(candidate) > 0),
        )
        detected_spans = transform(
            accepted,
            lambda candidate: span(candidate["kind"], candidate, candidate["by_rule"]),
        )
        return sort_spans(detected_spans, lambda s: [_kind_index(s), s["start"]])


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return ``doc_id`` and the ``personal_data`` spans detected in each full ``text``.

    Email and IP addresses, card numbers and international phone numbers that pass their fixed rule are always included.
    The classifier adds names, street addresses, birth dates, other identifying numbers and obfuscated email addresses
    when their probability is strictly above 0.5. If ``classifier`` is omitted, one is fitted on ``docs`` in the same pass.

    Null and empty texts have no spans. Duplicate rows are preserved, ``doc_id`` may be null, other columns are
    ignored, and empty input produces empty output.
    """
    doc_candidates = docs.select("doc_id", _candidate_spans().alias("candidates"))
    if classifier is None:
        doc_candidates = materialize(doc_candidates)
        classifier = _fit_from_candidates(doc_candidates)
    return doc_candidates.select(
        "doc_id", classifier.spans(col("candidates")).alias("personal_data")
    )


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier from labeler votes on unlabeled ``text``. Falls back to the priors if there are no candidates."""
    return _fit_from_candidates(
        materialize(docs.select(_candidate_spans().alias("candidates")))
    )


def redact_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace personal data detected in ``text`` with ``[REDACTED]``. Null text stays null."""
    return docs.withColumn(
        "text", redact(col("text"), classifier.spans(_candidate_spans()))
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior_log_odds: float
) -> np.ndarray:
    """Estimate labeler accuracies by EM from distinct vote rows (+1, -1, or 0 to abstain) and their counts."""
    accuracy = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(500):
        posterior = 1 / (1 + np.exp(-prior_log_odds - votes @ _logit(accuracy)))
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        previous = accuracy
        accuracy = np.clip(
            (n_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
            *_ACCURACY_RANGE
        )
        if np.allclose(accuracy, previous, atol=1e-7):
            break
    return accuracy


def _fit_from_candidates(doc_candidates: DataFrame) -> SpanClassifier:
    candidates = doc_candidates.select(inline("candidates"))
    counts = np.zeros(len(_VOTES_BY_PATTERN))
    for mask, count in candidates.groupBy("votes").count().collect():
        counts[mask] = count
    # Reliability is estimated from agreement. A single vote is only compared with the prior and would drift towards it.
    counts[np.count_nonzero(_VOTES_BY_PATTERN, axis=1) < 2] = 0
    accuracies = estimate_reliabilities(_VOTES_BY_PATTERN, counts, _PRIOR_LOG_ODDS)
    reliabilities = {
        labeler.name: float(accuracy) for labeler, accuracy in zip(LABELERS, accuracies)
    }

    soft_label = 1 / (1 + exp(-_vote_log_odds(reliabilities)[col("votes")]))
    labeled_features = candidates.select(
        soft_label.alias("personal"), explode("features").alias("feature")
    )
    feature_stats = np.zeros((2, len(KINDS) * _FEATURES_PER_KIND))
    for feature, *stats in (
        labeled_features.groupBy("feature")
        .agg(F.sum("personal"), F.count("*"))
        .collect()
    ):
        feature_stats[:, feature] = stats
    (positive_counts, total_counts), prior = feature_stats, 1 / (
        1 + np.exp(-_PRIOR_LOG_ODDS)
    )
    rates = (positive_counts + _FEATURE_PRIOR_COUNT * prior) / (
        total_counts + _FEATURE_PRIOR_COUNT
    )
    weights = _FEATURE_DISCOUNT * (_logit(rates) - _PRIOR_LOG_ODDS)
    return SpanClassifier(reliabilities, tuple(weights.round(3).tolist()))


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _vote_log_odds(reliabilities: dict[str, float]) -> Column:
    """Return an array of the log-odds that a span is personal data, indexed by vote bitmask."""
    weights = _logit(np.array([reliabilities[labeler.name] for labeler in LABELERS]))
    return array_literal(
        (_PRIOR_LOG_ODDS + _VOTES_BY_PATTERN @ weights).round(4).tolist(), "double"
    )


def _kind_index(candidate: Column) -> Column:
    return array_position(lit(list(KINDS)), candidate["kind"]).cast("int") - 1


def _candidate_spans() -> Column:
    """Return the candidate spans in ``text``, each with its ``votes`` bitmask and ``features``."""
    prefilters = list(dict.fromkeys(detector.clue for detector in DETECTORS))

    def detect(text: Column, prefilter_hits: Column, detector: Detector) -> Column:
        matches = find_matches(text, detector.pattern)
        if detector.rule:
            matches = F.filter(matches, lambda match: detector.rule(match["value"]))
        kind = lit(detector.kind)
        by_rule = lit(detector.rule is not None)
        tagged = transform(
            matches,
            lambda match: match.withField("kind", kind).withField("by_rule", by_rule),
        )
        return when(prefilter_hits[prefilters.index(detector.clue)], tagged).otherwise(
            array()
        )

    def detect_all(text: Column) -> Column:
        prefilter_hits = array(*(text.rlike(prefilter) for prefilter in prefilters))
        return bind(
            prefilter_hits,
            lambda hits: concat(
                *(detect(text, hits, detector) for detector in DETECTORS)
            ),
        )

    def drop_covered_candidates(sorted_spans: Column) -> Column:
        max_rule_ends = prefix_scan(
            transform(sorted_spans, lambda s: s["end"] * s["by_rule"].cast("int")),
            greatest,
        )
        return bind(
            max_rule_ends,
            lambda ends: F.filter(
                sorted_spans, lambda s, i: s["by_rule"] | (s["end"] > ends[i])
            ),
        )

    matches = sort_spans(
        bind(normalize_text(), detect_all),
        lambda s: [s["start"], (~s["by_rule"]).cast("int")],
    )
    return transform(bind(matches, drop_covered_candidates), _featurize_candidate)


def _featurize_candidate(candidate: Column) -> Column:
    votes = sum(
        labeler.fires(candidate).cast("int") * (1 << bit)
        for bit, labeler in enumerate(LABELERS)
    )
    raw_features = [
        regexp_replace(regexp_replace(candidate["value"], r"\p{L}+", "a"), r"\d", "9"),
        regexp_extract(candidate["value"], r"^\W?(\p{L}+|\d{1,3})", 1),
        regexp_extract(candidate["before"], r"(\p{L}+)\P{L}*\z", 1),
        regexp_extract(candidate["after"], r"\p{L}+", 0),
    ]
    buckets = (
        pmod(F.hash(lit(i), lower(feature)), lit(_FEATURES_PER_KIND))
        for i, feature in enumerate(raw_features)
    )
    features = array(
        *(_kind_index(candidate) * _FEATURES_PER_KIND + bucket for bucket in buckets)
    )
    candidate_span = span(candidate["kind"], candidate, candidate["by_rule"])
    return candidate_span.withField("votes", votes).withField("features", features)
