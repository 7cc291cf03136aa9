"""Scores that combine a contract's trend and duration gap. A lower score indicates a better contract to short."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lag

from hedgerow.functions.series import daily_window
from hedgerow.operators.exponential import with_forward_filled_means
from hedgerow.operators.hedges import SQUARED_GAP
from hedgerow.operators.ranking import OVER_BOOK_DAY
from hedgerow.settings import DEFAULTS

LOGISTIC_SCORE = "trend / (1 + exp(-lag_gap))"
RATIO_SCORE = (
    "IF(trend < 0, IF(lag_gap = 0, double('-inf'), trend / lag_gap), trend * lag_gap)"
)

_INPUT_COLUMNS = ["book_id", "contract", "trade_date", "trend", "lag_gap"]


def build_hedge_candidates(aligned: DataFrame) -> DataFrame:
    """Return each book's contracts, quoted or not, with its index data for each calendar day the index covers.

    ``aligned`` is the output of `align_to_book_calendar` called with `index_returns`. ``lag_ctd_dur`` is the contract's
    duration on the previous day of the book calendar, and ``lag_gap`` is its squared duration gap on the previous day
    of the output. Each is null if the contract had no duration on that exact day; values are not forward-filled.

    Scoring and selection alternate between windows by book and contract and windows by book and day. If ``aligned``
    was built with ``whole_books``, none of these steps shuffles. Otherwise each step shuffles on its own keys, which
    distributes even a very large book across the cluster.
    """
    contract_window = daily_window("book_id", "contract")
    return (
        aligned.drop("indexed")
        .withColumn("lag_ctd_dur", lag("ctd_dur").over(contract_window))
        .filter("mod_dur IS NOT NULL")
        .withColumn("lag_gap", expr(f"lag({SQUARED_GAP})").over(contract_window))
    )


def compute_logistic_score(candidates: DataFrame) -> DataFrame:
    """Multiply the trend by the logistic function of the duration gap, a factor between 0.5 and 1."""
    return _filter_scorable(candidates).selectExpr(
        "*", "sqrt(lag_gap) AS lag_abs_gap", f"{LOGISTIC_SCORE} AS score"
    )


def compute_ratio_score(candidates: DataFrame) -> DataFrame:
    """Compute trend / gap for a negative trend (negative infinity if the gap is zero), and trend * gap otherwise."""
    return _filter_scorable(candidates).selectExpr("*", f"{RATIO_SCORE} AS score")


def with_smoothed_scores(
    candidates: DataFrame, spans: Sequence[int] = DEFAULTS.smoothing_spans
) -> DataFrame:
    """Add ``mean_<span>``, the ratio score smoothed and forward-filled over the days on which the book has any score.

    Infinite scores are treated as missing. Days on which the book has no score get a null mean and apply no decay.
    """
    scored = candidates.selectExpr(
        "*",
        f"nullif({RATIO_SCORE}, double('-inf')) AS _finite_score",
        f"bool_or(trend IS NOT NULL AND lag_gap IS NOT NULL) {OVER_BOOK_DAY} AS _scored_day",
    )
    smoothed = with_forward_filled_means(
        scored, ["book_id", "contract", "_scored_day"], "_finite_score", spans
    )
    return smoothed.drop("_finite_score", "_scored_day")


def compute_smoothed_score(
    candidates: DataFrame, spans: Sequence[int] = DEFAULTS.smoothing_spans
) -> DataFrame:
    """Unpivot `with_smoothed_scores` to one row per span, starting at each contract's first finite score."""
    if not spans:
        return compute_smoothed_score(candidates, [1]).limit(0)
    span_structs = ", ".join(
        f"struct({span} AS span, mean_{span} AS score)" for span in spans
    )
    return (
        with_smoothed_scores(candidates, spans)
        .selectExpr("*", f"inline(array({span_structs}))")
        .filter("score IS NOT NULL")
        .select("book_id", "span", "contract", "trade_date", "score")
    )


def _filter_scorable(candidates: DataFrame) -> DataFrame:
    return candidates.filter("trend IS NOT NULL AND lag_gap IS NOT NULL").select(
        *_INPUT_COLUMNS
    )
