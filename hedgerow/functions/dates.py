"""Calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc


def month_start(date_col: str = "trade_date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month").alias("month_start")


def weekdays_between(start: str, end: str) -> Column:
    """Count weekdays from ``start`` (inclusive) to ``end`` (exclusive), including holidays."""
    return (
        _weekdays_since_reference_monday(end) - _weekdays_since_reference_monday(start)
    ).cast("int")


def _weekdays_since_reference_monday(date_col: str) -> Column:
    days = f"datediff({date_col}, DATE '1970-01-05')"
    return expr(f"5 * floor({days} / 7) + least(pmod({days}, 7), 5)")
