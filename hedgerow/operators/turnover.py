"""Duration tracking and turnover metrics for the selected hedges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag

from hedgerow.functions.dates import weekdays_between
from hedgerow.functions.series import daily_window
from hedgerow.functions.statistics import sample_std
from hedgerow.operators.combine import fan_out
from hedgerow.operators.ranking import OVER_BOOK_DAY
from hedgerow.operators.selection import IS_RATIO_RULE, RATIO_PREFIX, RULE_SPAN

MATCH_COLUMNS = ["match_contract", "match_dur"]

_BOOK_SPAN_KEY = ["book_id", "span"]


def duration_tracking(choices: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the same-day contract and index durations for every quoted selection in `rule_choices`."""
    columns = ["book_id", "hedge_rule", "trade_date", "contract", "ctd_dur", "mod_dur"]
    return choices.filter("quoted").select(*columns, *extra_columns)


def split_duration_by_contract(duration_match: DataFrame) -> DataFrame:
    """Split the matched hedge's duration into one series per contract ever selected, null while it is not held."""
    selected_contracts = duration_match.select("book_id", "contract").distinct()
    return fan_out(
        selected_contracts,
        duration_match.withColumnRenamed("contract", "held"),
        "book_id",
    ).selectExpr(
        "book_id",
        "trade_date",
        "contract",
        "contract = held AS chosen",
        "IF(contract = held, ctd_dur, NULL) AS hedge_dur",
        "mod_dur",
    )


def pivot_durations(
    duration_by_contract: DataFrame, book_id: int, contracts: list[str] | None = None
) -> DataFrame:
    """Pivot one book from `split_duration_by_contract` to one column per contract for plotting.

    If ``contracts`` is omitted, Spark first runs a job to find the distinct pivot values.
    """
    book_durations = duration_by_contract.filter(col("book_id") == book_id)
    return (
        book_durations.groupBy("trade_date", "mod_dur")
        .pivot("contract", contracts)
        .max("hedge_dur")
    )


def with_match(choices: DataFrame) -> DataFrame:
    """Add the 'match' rule's same-day quoted selection as `MATCH_COLUMNS`.

    Accepts the output of `rule_choices` or `duration_tracking`.
    """
    is_match = (
        "hedge_rule = 'match' AND quoted"
        if "quoted" in choices.columns
        else "hedge_rule = 'match'"
    )
    match_template = f"max(IF({is_match}, {{}}, NULL)) {OVER_BOOK_DAY}"
    return choices.selectExpr(
        "*",
        f"{match_template.format('contract')} AS match_contract",
        f"{match_template.format('ctd_dur')} AS match_dur",
    )


def selection_vs_match(duration_tracking: DataFrame) -> DataFrame:
    """Compare each ratio rule's contract and duration with the 'match' rule's, on days when both have a selection.

    No shuffle is needed if `with_match` has already been applied to the input.
    """
    has_match_columns = set(MATCH_COLUMNS) <= set(duration_tracking.columns)
    return (
        (duration_tracking if has_match_columns else with_match(duration_tracking))
        .filter(f"{IS_RATIO_RULE} AND match_contract IS NOT NULL")
        .selectExpr(
            "book_id",
            f"{RULE_SPAN} AS span",
            "trade_date",
            "contract",
            "ctd_dur AS signal_dur",
            "match_contract",
            "match_dur",
            "contract = match_contract AS same_contract",
        )
    )


def duration_dispersion(duration_tracking: DataFrame) -> DataFrame:
    """Compute the standard deviation of each rule's hedge duration, and of the index duration on 'match' rule days."""
    return (
        duration_tracking.selectExpr(
            "*", "stack(2, hedge_rule, ctd_dur, 'index', mod_dur) AS (series, duration)"
        )
        .filter("series <> 'index' OR hedge_rule = 'match'")
        .groupBy("book_id", "series")
        .agg(expr("count(duration) AS n_days"), sample_std("duration").alias("dur_std"))
    )


def holding_periods(score_selection: DataFrame) -> DataFrame:
    """Compute the holding periods between contract switches, in weekdays, excluding the first and the open period."""
    span_window = daily_window(*_BOOK_SPAN_KEY)
    return (
        score_selection.withColumn("held_contract", lag("contract").over(span_window))
        .filter("contract <> held_contract")
        .withColumn("start_date", lag("trade_date").over(span_window))
        .filter("start_date IS NOT NULL")
        .selectExpr(
            *_BOOK_SPAN_KEY,
            "trade_date AS end_date",
            "start_date",
            "held_contract",
            "contract AS next_contract",
        )
        .withColumn("held_days", weekdays_between("start_date", "end_date"))
    )


def holding_histogram(holding_periods: DataFrame, n_bins: int = 20) -> DataFrame:
    """Count holding periods in equal-width bins from each group's minimum to maximum length, including empty bins.

    Bins are assigned with integer arithmetic, so a length on a bin edge always falls in the upper bin. If all
    lengths are equal, the range extends half a day on either side.

    Each group has at most one holding period per day. Input that retains the partitioning and ordering of
    `holding_periods` needs neither a shuffle nor a sort.
    """
    span_window = Window.partitionBy(*_BOOK_SPAN_KEY)
    bin_index_sql = f"least((held_days - shortest) * {n_bins}L div (longest - shortest), {n_bins - 1})"
    bin_counts_sql = ", ".join(
        f"count_if(position = {index})" for index in range(n_bins)
    )
    padding_sql = "IF(shortest = longest, 0.5D, 0D)"
    return (
        holding_periods.select(*_BOOK_SPAN_KEY, "held_days")
        .withColumns(
            {
                "shortest": F.min("held_days").over(span_window),
                "longest": F.max("held_days").over(span_window),
            }
        )
        .selectExpr(
            *_BOOK_SPAN_KEY,
            f"IF(shortest = longest, {n_bins // 2}, {bin_index_sql}) AS position",
            f"shortest - {padding_sql} AS lo",
            f"longest + {padding_sql} AS hi",
        )
        .groupBy(*_BOOK_SPAN_KEY, "lo", "hi")
        .agg(expr(f"array({bin_counts_sql}) AS counts"))
        .selectExpr("*", "posexplode(counts) AS (position, n_holdings)")
        .selectExpr(
            *_BOOK_SPAN_KEY,
            "position + 1 AS bin",
            f"lo + position * (hi - lo) / {n_bins} AS bin_lo",
            f"lo + (position + 1) * (hi - lo) / {n_bins} AS bin_hi",
            "n_holdings",
        )
    )


def turnover_summary(
    score_selection: DataFrame,
    holding_periods: DataFrame,
    duration_dispersion: DataFrame,
) -> DataFrame:
    """Summarise days selected, completed holdings, mean holding period and duration dispersion per book and span."""
    day_counts = score_selection.groupBy(*_BOOK_SPAN_KEY).agg(
        expr("count(*) AS n_days")
    )
    holding_stats = holding_periods.groupBy(*_BOOK_SPAN_KEY).agg(
        expr("count(*) AS n_holdings"), expr("avg(held_days) AS mean_days")
    )
    return (
        day_counts.join(holding_stats, _BOOK_SPAN_KEY, "left")
        .withColumn("series", expr(f"concat('{RATIO_PREFIX}', span)"))
        .join(duration_dispersion.drop("n_days"), ["book_id", "series"], "left")
        .selectExpr(
            *_BOOK_SPAN_KEY,
            "n_days",
            "coalesce(n_holdings, 0) AS n_holdings",
            "mean_days",
            "int(bround(mean_days)) AS rounded_days",
            "dur_std",
        )
    )
