"""Statistical aggregates that detect constant samples exactly, to avoid dividing by floating-point noise.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import expr, product, try_divide, when

from hedgerow.settings import TRADING_DAYS


def sample_std(value: str) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 if all are equal."""
    return expr(
        f"IF(count({value}) > 1 AND min({value}) = max({value}), 0D, stddev_samp({value}))"
    )


def sharpe_ratio(
    value: str, periods: int = TRADING_DAYS, over: WindowSpec | None = None
) -> Column:
    """Return the annualised Sharpe ratio of a group or of the window ``over``; null unless the values vary."""
    aggs = [expr(f"{name}({value})") for name in ("min", "max", "avg", "stddev_samp")]
    min_value, max_value, mean, stddev = (
        aggs if over is None else [agg.over(over) for agg in aggs]
    )
    return when(min_value < max_value, try_divide(mean, stddev) * periods**0.5)


def sample_summary_sql(value: str) -> str:
    """Build SQL for the per-group summary statistics required by `pooled_sharpe_ratio_sql`."""
    return (
        f"struct(count({value}) AS n, avg({value}) AS mean, var_pop({value}) * count({value}) AS squares, "
        f"min({value}) AS low, max({value}) AS high)"
    )


def pooled_sharpe_ratio_sql(summaries: str, periods: int = TRADING_DAYS) -> str:
    """Build SQL for the pooled `sharpe_ratio` from an array of `sample_summary_sql` structs of non-empty groups.

    Squared deviations are merged as a sum of non-negative terms to avoid catastrophic cancellation.
    """
    initial_state = "struct(0L AS n, 0D AS mean, 0D AS squares, double(NULL) AS low, double(NULL) AS high)"
    delta = "(b.mean - a.mean)"
    weight = "(b.n / (a.n + b.n))"
    merged_state = (
        f"struct(a.n + b.n AS n, a.mean + {delta} * {weight} AS mean, "
        f"a.squares + b.squares + {delta} * {delta} * a.n * {weight} AS squares, "
        "least(a.low, b.low) AS low, greatest(a.high, b.high) AS high)"
    )
    ratio = f"IF(a.low < a.high, try_divide(a.mean, sqrt(a.squares / (a.n - 1))) * {periods**0.5}D, NULL)"
    return f"aggregate({summaries}, {initial_state}, (a, b) -> {merged_state}, a -> {ratio})"


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of two non-null columns. Yields null instead of failing if either is constant."""
    pearson = f"try_divide(covar_samp({x}, {y}), stddev_samp({x}) * stddev_samp({y}))"
    return expr(
        f"CASE WHEN min({x}) = max({x}) OR min({y}) = max({y}) THEN NULL "
        f"WHEN abs({pearson}) > 1 THEN signum({pearson}) ELSE {pearson} END"
    )


def total_return(value: str) -> Column:
    """Compute the compounded return of a group."""
    return product(expr(f"1 + ({value})")) - 1


def date_range() -> list[Column]:
    """Return aggregates for the ``first_date`` and ``last_date`` of a group."""
    return [expr("min(trade_date) AS first_date"), expr("max(trade_date) AS last_date")]
