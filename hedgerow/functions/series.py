"""Window functions for differences, rolling statistics and running totals over daily time series.

A series has at most one row per day, so window partition size is bounded by the date range regardless of table size.
"""

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, product, try_divide, when


def daily_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``trade_date``."""
    return Window.partitionBy(*keys).orderBy("trade_date")


def expanding_window(series: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows up to and including the current row."""
    return series.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(series: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return series.rowsBetween(Window.unboundedPreceding, -1)


def change(value: str, series: WindowSpec, rows: int = 1) -> Column:
    """Return the difference between the current value and the value ``rows`` rows earlier."""
    return col(value) - F.lag(value, rows).over(series)


def simple_return(value: str, series: WindowSpec) -> Column:
    """Return the relative change from the previous row, or null if the previous value is null or 0."""
    return try_divide(value, F.lag(value).over(series)) - 1


def rolling(
    aggregate: Callable[[str], Column],
    value: str,
    series: WindowSpec,
    rows: int,
    lag: int = 0,
) -> Column:
    """Apply ``aggregate`` over ``rows`` rows ending ``lag`` rows back. Null unless all are present and non-null."""
    frame = series.rowsBetween(1 - rows - lag, -lag)
    return when(count(value).over(frame) == rows, aggregate(value).over(frame))


def running_sum(value: Column, series: WindowSpec) -> Column:
    """Return the cumulative sum. A null input yields null for that row without resetting the sum."""
    return when(value.isNotNull(), F.sum(value).over(expanding_window(series)))


def compounded(value: Column, series: WindowSpec) -> Column:
    """Compound returns cumulatively, supporting losses of 100% or more. Nulls are handled as in `running_sum`."""
    return when(
        value.isNotNull(), product(value + 1).over(expanding_window(series)) - 1
    )
