"""Rules that select one hedge contract per book and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lag

from hedgerow.functions.series import daily_window
from hedgerow.operators.blocks import expand_to_book_days
from hedgerow.operators.hedges import (
    SQUARED_GAP,
    with_lagged_weights,
    with_neutral_weights,
)
from hedgerow.operators.ranking import (
    BOOK_DAY_KEY,
    select_lowest_with_ties,
    select_lowest,
    select_lowest_per_rule,
)
from hedgerow.operators.scores import LOGISTIC_SCORE, RATIO_SCORE, with_smoothed_scores

# The score expression that each non-ratio rule minimises.
BASE_RULES = {
    "match": "(lag_ctd_dur - lag_mod_dur) * (lag_ctd_dur - lag_mod_dur)",
    "trend": "IF(rtn IS NULL OR ctd_dur IS NULL, NULL, trend)",
    "logistic": LOGISTIC_SCORE,
}
_FLAGGED_TREND_EXPR = "IF(has_rtn AND ctd_dur IS NOT NULL, trend, NULL)"

# A ratio rule's name is this prefix followed by its smoothing span, where 0 means unsmoothed.
RATIO_PREFIX = "ratio_"
IS_RATIO_RULE = f"startswith(hedge_rule, '{RATIO_PREFIX}')"
RULE_SPAN = f"try_cast(substr(hedge_rule, {len(RATIO_PREFIX) + 1}) AS int)"


def ratio_rules(spans: Sequence[int]) -> list[str]:
    """Return the names of the unsmoothed ratio rule and of the smoothed rule for each of ``spans``."""
    return [f"{RATIO_PREFIX}{span}" for span in (0, *spans)]


def rule_choices(candidates: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Select one `build_hedge_candidates` row per rule, book and day, adding ``hedge_rule`` and ``score``.

    The rules use only lagged data, so 'match' and the smoothed rules can select a contract that is not ``quoted``
    that day. There is no fallback to the next-best contract.
    """
    return select_lowest_per_rule(*prepare_rule_scores(candidates, rules))


def prepare_rule_scores(
    candidates: DataFrame, rules: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the candidates with all columns required by ``rules``, and the SQL expression each rule minimises."""
    score_exprs, spans = {}, []
    for rule in rules:
        span = rule.removeprefix(RATIO_PREFIX)
        if rule == "trend" and "has_rtn" in candidates.columns:
            score_exprs[rule] = _FLAGGED_TREND_EXPR
        elif rule in BASE_RULES:
            score_exprs[rule] = BASE_RULES[rule]
        elif span == rule or not span.isdecimal():
            raise ValueError(
                f"unknown rule {rule!r}; choose from {', '.join(BASE_RULES)} and {RATIO_PREFIX}<span>"
            )
        elif int(span) == 0:
            score_exprs[rule] = RATIO_SCORE
        else:
            spans.append(int(span))
            score_exprs[rule] = f"mean_{spans[-1]}"
    return with_smoothed_scores(candidates, spans) if spans else candidates, score_exprs


def lagged_duration_match(choices: DataFrame) -> DataFrame:
    """Filter `rule_choices` to the quoted selections of the 'match' rule, with same-day durations."""
    return choices.filter("hedge_rule = 'match' AND quoted").select(
        *BOOK_DAY_KEY, "contract", "ctd_dur", "mod_dur"
    )


def filter_logistic_selection(choices: DataFrame) -> DataFrame:
    """Filter `rule_choices` to the 'logistic' rule."""
    return choices.filter("hedge_rule = 'logistic'").select(
        *BOOK_DAY_KEY, "contract", "score"
    )


def score_selection(choices: DataFrame) -> DataFrame:
    """Filter `rule_choices` to the ratio rules and extract each rule's span."""
    return choices.filter(IS_RATIO_RULE).selectExpr(
        "book_id", f"{RULE_SPAN} AS span", "trade_date", "contract", "score"
    )


def weakest_legs(
    book_contracts: DataFrame, contract_days: DataFrame, whole_books: bool = False
) -> DataFrame:
    """Select the lowest-trend contract among those with a return and a duration, even if all trends are positive.

    This applies the 'trend' rule to all days, whether or not the index is quoted. See `expand_to_book_days` for
    ``whole_books``.
    """
    candidates = contract_days.dropna(subset=["trend", "rtn", "ctd_dur"])
    return select_lowest(
        expand_to_book_days(
            book_contracts.drop("index_code"), candidates, whole_books=whole_books
        ),
        "trend",
    )


def weakest_trend(weakest_legs: DataFrame) -> DataFrame:
    """Return the contracts selected by `weakest_legs`, with their trend, return and duration."""
    return weakest_legs.select(*BOOK_DAY_KEY, "contract", "trend", "rtn", "ctd_dur")


def matched_legs(legs: DataFrame) -> DataFrame:
    """Select the leg with the closest same-day duration, and add the previous day's contract and weights.

    Each book's first day is dropped because it has no previous selection.
    """
    selected = with_neutral_weights(
        select_lowest(legs.selectExpr("*", f"{SQUARED_GAP} AS mse"), "mse")
    )
    lagged = selected.withColumn(
        "lag_contract", lag("contract").over(daily_window("book_id"))
    )
    return with_lagged_weights(lagged, "book_id").filter("lag_contract IS NOT NULL")


def matched_contract(matched_legs: DataFrame) -> DataFrame:
    """Return the contracts selected by `matched_legs`, with their durations and squared duration gap."""
    return matched_legs.select(
        *BOOK_DAY_KEY, "contract", "lag_contract", "mod_dur", "ctd_dur", "mse"
    )


def select_best_matches_with_ties(legs: DataFrame) -> DataFrame:
    """Return all contracts tied for the closest duration per book and day, with the tie count."""
    tied = select_lowest_with_ties(legs.selectExpr("*", f"{SQUARED_GAP} AS mse"), "mse")
    return tied.select(*BOOK_DAY_KEY, "contract", "mse", "n_tied")
