"""Schema normalisation, validation and daily deduplication of raw quotes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hedgerow.functions.dates import month_start
from hedgerow.functions.tickers import PRICE_FIELD, ticker_root

DAILY_KEY = ["feed", "ticker_root", "field_name", "trade_date"]

# The max of this struct is the latest quote. Timestamp ties go to the higher quote_id, which is the correction.
RANKED_QUOTE = "struct(quote_ts, quote_id, quote_value)"

_MIDNIGHT_EXPR = "CAST(trade_date AS timestamp_ntz)"

# Date bucket size. Use whole weeks so that weekends leave the same columns null in every bucket. Larger buckets cost
# more, because each quote is tested against every column.
_DAYS_PER_RUN = 14

# Maps each rejection reason to the condition that a valid quote must satisfy, in evaluation order.
_VALIDATION_RULES = {
    "no_time": "quote_ts IS NOT NULL",
    "no_root": "ticker IS NOT NULL AND ticker <> '' AND NOT startswith(ticker, ' ')",
    "no_field": "field_name IS NOT NULL",
    "no_value": "quote_value IS NOT NULL AND NOT isnan(quote_value)",
    "infinite_value": "abs(quote_value) <> double('inf')",
}
IS_VALID = " AND ".join(_VALIDATION_RULES.values())

# HyperLogLog sketches have 2^14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def normalise_quotes(raw: DataFrame, feed: str) -> DataFrame:
    """Convert a feed's rows, including invalid ones, to the ``quotes`` schema that all other operators expect.

    Only the risk feed has meaningful field names; the other feeds' original values are preserved in ``sent_field``.
    """
    is_price_feed = feed == "futures_prices"
    return raw.withColumn("ticker_root", ticker_root()).selectExpr(
        f"'{feed}' AS feed",
        "quote_id",
        "quote_ts",
        "ticker",
        "ticker_root",
        "field_name" if feed == "futures_risk" else f"'{PRICE_FIELD}' AS field_name",
        "date(quote_ts) AS trade_date",
        "px_last AS quote_value" if is_price_feed else "field_value AS quote_value",
        "string(NULL) AS sent_field" if is_price_feed else "field_name AS sent_field",
        "received_at",
    )


def usable_quotes(quotes: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return the valid quotes for ``fields``, which maps each field name to the SQL predicate that selects it."""
    return quotes.filter(f"{IS_VALID} AND ({' OR '.join(fields.values())})")


def get_daily_closes(
    quotes: DataFrame,
    keys: Sequence[str],
    fields: Mapping[str, str],
    flag_fields: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``keys`` and day, with the latest valid quote for each of ``fields`` pivoted into a column.

    Each column holds a struct (``quote_ts``, ``quote_id``, ``quote_value``) or null. Deduplication and pivoting share
    one aggregation, and map-side partial aggregation avoids shuffling every row of a heavily quoted ticker.

    Each series is shuffled in multi-day buckets, one bucket per row. Daily rows compress well only next to adjacent
    days, and the more partitions a shuffle has, the more likely it is to separate them.

    Fields in ``flag_fields`` yield only a presence flag (true or null), so their quotes are never shuffled.
    """
    slot_offsets = {name: i * _DAYS_PER_RUN for i, name in enumerate(fields)}
    when_clauses = " ".join(
        f"WHEN {fields[name]} THEN {offset}" for name, offset in slot_offsets.items()
    )
    day_in_bucket = f"pmod(unix_date(trade_date), {_DAYS_PER_RUN})"
    # The aggregation sorts by its first key, so this hash prefix keeps a series' buckets adjacent. With times stored
    # as offsets from midnight, neighbouring closes differ in only a few bytes and compress well.
    series_hash = f"shiftleft(bigint(hash({', '.join(keys)}) & 65535), 32)"
    slot_exprs = [
        "true" if name in flag_fields else "_quote"
        for name in fields
        for _ in range(_DAYS_PER_RUN)
    ]
    buckets = (
        usable_quotes(quotes, fields)
        .selectExpr(
            *keys,
            f"{series_hash} | ((unix_date(trade_date) - {day_in_bucket}) & 4294967295L) AS _series_run",
            f"struct(quote_ts - {_MIDNIGHT_EXPR} AS time_of_day, quote_id, quote_value) AS _quote",
            f"CASE {when_clauses} END + {day_in_bucket} AS _slot",
        )
        .groupBy("_series_run", *keys)
        .agg(
            *(
                expr(f"max(IF(_slot = {slot}, {sql}, NULL)) AS _close_{slot}")
                for slot, sql in enumerate(slot_exprs)
            )
        )
    )

    def build_day_struct(day: int) -> str:
        closes = ", ".join(
            f"_close_{offset + day} AS {name}" for name, offset in slot_offsets.items()
        )
        return f"struct({day} AS _day, {closes})"

    close_template = f"struct({_MIDNIGHT_EXPR} + {{0}}.time_of_day AS quote_ts, {{0}}.quote_id, {{0}}.quote_value)"
    columns = [
        (
            name
            if name in flag_fields
            else f"nvl2({name}, {close_template.format(name)}, NULL) AS {name}"
        )
        for name in fields
    ]
    return (
        buckets.selectExpr(
            "_series_run",
            *keys,
            f"inline(array({', '.join(map(build_day_struct, range(_DAYS_PER_RUN)))}))",
        )
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in fields))
        .withColumn(
            "trade_date",
            expr(
                "date_from_unix_date(int(shiftright(shiftleft(_series_run, 32), 32)) + _day)"
            ),
        )
        .selectExpr("trade_date", *keys, *columns)
    )


def deduplicate_closes(closes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a union of `get_daily_closes` results, keeping each field's latest quote per ``keys`` and day."""
    fields = [
        column for column in closes.columns if column not in ("trade_date", *keys)
    ]
    return closes.groupBy("trade_date", *keys).agg(
        *(expr(f"max({name}) AS {name}") for name in fields)
    )


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Return the value and id of the latest valid quote per feed, root, field and day."""
    latest = expr(f"max({RANKED_QUOTE}) AS _latest")
    # This is a sort-based aggregation, which is fastest with the high-cardinality key first.
    daily_quotes = quotes.filter(IS_VALID).groupBy(*reversed(DAILY_KEY)).agg(latest)
    return daily_quotes.select(*DAILY_KEY, "_latest.quote_value", "_latest.quote_id")


def quarantine(quotes: DataFrame) -> DataFrame:
    """Return invalid rows in their source format, with the first failed validation rule as ``reason``."""
    when_clauses = " ".join(
        f"WHEN NOT ({condition}) THEN '{reason}'"
        for reason, condition in _VALIDATION_RULES.items()
    )
    return quotes.filter(f"NOT ({IS_VALID})").selectExpr(
        "feed",
        "quote_id",
        "quote_ts",
        "ticker",
        "IF(feed = 'futures_prices', quote_value, NULL) AS px_last",
        "sent_field AS field_name",
        "IF(feed = 'futures_prices', NULL, quote_value) AS field_value",
        "received_at",
        f"CASE {when_clauses} END AS reason",
    )


def count_rejected_quotes(quarantined: DataFrame) -> DataFrame:
    """Count the occurrences of each rejected quote."""
    return quarantined.groupBy("feed", "quote_id", "reason", "ticker").agg(
        expr("count(*) AS n_copies")
    )


def find_duplicate_keys(quotes: DataFrame) -> DataFrame:
    """Return daily keys that have multiple valid rows, with counts of rows, distinct quotes and distinct values.

    The feeds are scanned once. Aggregating in stages (by quote, then value, then key) distributes a skewed key
    across all tasks.
    """
    per_value = (
        quotes.filter(IS_VALID)
        .groupBy(*DAILY_KEY, "quote_value", "quote_id")
        .count()
        .groupBy(*DAILY_KEY, "quote_value")
        .agg(expr("sum(count) AS n_rows"), expr("count(*) AS n_quotes"))
    )
    # Duplicates of a quote have the same value, so distinct id counts can be summed across values.
    per_key = per_value.groupBy(*DAILY_KEY).agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n_quotes) AS n_quotes"),
        expr("count(*) AS n_values"),
        expr("min(quote_value) AS min_value"),
        expr("max(quote_value) AS max_value"),
    )
    return per_key.filter("n_rows > 1")


def clean_quotes_strict(quotes: DataFrame) -> DataFrame:
    """Like `clean_quotes`, but fail the job on a duplicate daily key. For feeds that guarantee unique keys."""
    message = f"concat_ws(' ', 'repeated daily key:', {', '.join(DAILY_KEY)})"
    return (
        quotes.filter(IS_VALID)
        .groupBy(*DAILY_KEY)
        .agg(
            expr("count(*) AS n_rows"),
            *(F.max(column).alias(column) for column in ("quote_value", "quote_id")),
        )
        .filter(f"assert_true(n_rows = 1, {message}) IS NULL")
        .drop("n_rows")
    )


def compute_monthly_coverage(quotes: DataFrame) -> DataFrame:
    """Count valid rows per feed and month, and estimate distinct roots and root-days with fixed-size HLL sketches."""

    def approx_distinct_sql(columns: str) -> str:
        return (
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64({columns}), {_SKETCH_BITS}))"
        )

    return (
        quotes.filter(IS_VALID)
        .groupBy("feed", month_start())
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"{approx_distinct_sql('ticker_root')} AS approx_roots"),
            expr(
                f"{approx_distinct_sql('ticker_root, trade_date')} AS approx_root_days"
            ),
        )
    )
