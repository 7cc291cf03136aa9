"""Duration matching on point-in-time data as of each morning ('live') and on all quotes ('restated').

The views differ only by late-arriving and corrected quotes, so comparing them measures a backtest's look-ahead bias.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hedgerow.functions.tickers import index_code
from hedgerow.operators.combine import fan_out_to_books
from hedgerow.operators.panels import INDEX_FIELDS, RISK_FIELDS
from hedgerow.operators.quotes import RANKED_QUOTE, usable_quotes
from hedgerow.operators.ranking import BOOK_DAY_KEY, select_lowest_per_rule

DATA_VIEWS = ("live", "restated")


def get_as_of_values(
    quotes: DataFrame, name: str, max_age: int = 7, decision_hour: int = 8
) -> DataFrame:
    """Return the latest value quoted one to ``max_age`` days earlier, per root and day, as ``restated_<name>``.

    ``live_<name>`` uses only quotes received before ``decision_hour`` on that day. Each day's quotes are first reduced
    map-side to the latest per morning of first availability, so the explode does not amplify heavily quoted roots.
    """
    days_until_known = (
        f"datediff(date(received_at - INTERVAL {decision_hour} HOURS), trade_date) + 1"
    )
    known_at_age = expr(
        f"least(greatest({days_until_known}, 1), {max_age + 1}) AS known_at_age"
    )
    return (
        quotes.groupBy("trade_date", "ticker_root", known_at_age)
        .agg(expr(f"max({RANKED_QUOTE}) AS quote"))
        .selectExpr("*", f"explode(sequence(1, {max_age})) AS age")
        .groupBy(expr("date_add(trade_date, age) AS trade_date"), "ticker_root")
        .agg(
            expr(
                f"max(IF(age >= known_at_age, quote, NULL)).quote_value AS live_{name}"
            ),
            expr(f"max(quote).quote_value AS restated_{name}"),
        )
    )


def select_as_of_matches(
    book_contracts: DataFrame,
    risk_quotes: DataFrame,
    index_quotes: DataFrame,
    index_returns: DataFrame,
) -> DataFrame:
    """Select the closest duration match per ``data_view`` for each day on which the book's index has levels."""
    futures = get_as_of_values(
        usable_quotes(risk_quotes, {"ctd_dur": RISK_FIELDS["ctd_dur"]}), "ctd_dur"
    )
    indices = (
        get_as_of_values(
            usable_quotes(index_quotes, {"mod_dur": INDEX_FIELDS["mod_dur"]}), "mod_dur"
        )
        .withColumn("index_code", index_code())
        .join(
            index_returns.select("index_code", "trade_date", "mbs_rtn"),
            ["index_code", "trade_date"],
        )
    )
    legs = fan_out_to_books(
        book_contracts, futures.withColumnRenamed("ticker_root", "contract")
    )
    squared_gaps = {
        view: f"({view}_ctd_dur - {view}_mod_dur) * ({view}_ctd_dur - {view}_mod_dur)"
        for view in DATA_VIEWS
    }
    duration_exprs = (
        f"IF(hedge_rule = 'live', live_{name}, restated_{name}) AS {name}"
        for name in ("ctd_dur", "mod_dur")
    )
    return select_lowest_per_rule(
        legs.join(indices, ["index_code", "trade_date"]), squared_gaps
    ).selectExpr(
        "book_id",
        "hedge_rule AS data_view",
        "trade_date",
        "contract",
        *duration_exprs,
        "mbs_rtn",
    )


def with_weights_and_returns(
    as_of_matches: DataFrame, panel_returns: DataFrame
) -> DataFrame:
    """Add the unbounded duration-based hedge weight and the day's realised basis return to each match."""
    weight_expr = "try_divide(mod_dur, ctd_dur + mod_dur)"
    return as_of_matches.join(
        panel_returns, [*BOOK_DAY_KEY, "contract"], "left"
    ).selectExpr(
        *as_of_matches.drop("mbs_rtn").columns,
        f"{weight_expr} AS tsy_weight",
        f"(1 - {weight_expr}) * mbs_rtn - {weight_expr} * rtn AS basis_rtn",
    )


def find_view_mismatches(matches: DataFrame) -> DataFrame:
    """Return the book-days on which the live and restated views both select a contract and the contracts differ."""
    contract_aggs = (
        expr(f"max(IF(data_view = '{view}', contract, NULL)) AS {view}_contract")
        for view in DATA_VIEWS
    )
    return (
        matches.groupBy(*BOOK_DAY_KEY)
        .agg(*contract_aggs)
        .filter("live_contract <> restated_contract")
    )
