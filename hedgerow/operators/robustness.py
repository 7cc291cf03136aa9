"""Robustness checks for hedge rules: leave-one-contract-out analysis and performance by volatility regime."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    floor,
    last,
    lit,
    rank,
    row_number,
    struct,
)

from hedgerow.functions.series import expanding_window
from hedgerow.functions.statistics import (
    pooled_sharpe_ratio_sql,
    sample_summary_sql,
    sharpe_ratio,
)
from hedgerow.operators.basis import BASIS_RETURN
from hedgerow.operators.combine import fan_out, repartition_by_input_size
from hedgerow.operators.hedges import with_bounded_weights
from hedgerow.operators.ranking import BOOK_DAY_KEY, OVER_BOOK_DAY
from hedgerow.operators.selection import prepare_rule_scores
from hedgerow.settings import DEFAULTS, TIE_TOLERANCE

REGIMES = ("low", "mid", "high")


def select_fallback_contracts(
    candidates: DataFrame,
    rules: Sequence[str],
    min_weight: float = DEFAULTS.selected_min_weight,
) -> DataFrame:
    """Return each rule's priced ``winner`` per book and day, with its fallbacks if one contract is excluded.

    Only two exclusions can change the result: the winner, and the contract with the ``lowest`` score. The latter may
    lose the tie-break on name but still sets the tie threshold. Each selection is a struct of ``contract`` and
    ``basis_rtn``.
    """
    scored, score_exprs = prepare_rule_scores(candidates, rules)
    weighted = with_bounded_weights(
        scored.withColumn("tsy_rtn", col("rtn")),
        min_weight,
        "lag_ctd_dur",
        "lag_mod_dur",
    )
    df = weighted.selectExpr(
        *BOOK_DAY_KEY,
        "contract",
        BASIS_RETURN,
        *(f"{sql} AS score_{r}" for r, sql in score_exprs.items()),
    )

    def build_tiebreak_sql(min_score: str, excluded: str = "NULL") -> str:
        return f"min(IF(score_{{rule}} <= {min_score} + {TIE_TOLERANCE}D AND NOT place <=> {excluded}, place, NULL))"

    def build_rule_exprs(aggregates: dict[str, str], over: str = "") -> list[str]:
        return [
            f"{sql.format(rule=r)} {over} AS {name}_{r}"
            for r in rules
            for name, sql in aggregates.items()
        ]

    # Index the contracts by name within each book and day so that the many aggregates operate on plain numbers.
    df = df.withColumn(
        "place",
        row_number().over(Window.partitionBy(*BOOK_DAY_KEY).orderBy("contract")) - 1,
    )
    window_passes = [
        {"least": "min(score_{rule})", "lowest": "min_by(place, score_{rule})"},
        {
            "winner": build_tiebreak_sql("least_{rule}"),
            "second": "min(IF(place = lowest_{rule}, NULL, score_{rule}))",
        },
    ]
    for aggregates in window_passes:
        df = df.selectExpr("*", *build_rule_exprs(aggregates, OVER_BOOK_DAY))
    position_aggs = {
        "winner": "min(winner_{rule})",
        "without_winner": build_tiebreak_sql("least_{rule}", excluded="winner_{rule}"),
        "lowest": "min(lowest_{rule})",
        "without_lowest": build_tiebreak_sql("second_{rule}", excluded="lowest_{rule}"),
    }
    rule_structs = (
        f"struct('{r}' AS hedge_rule, get(offers, winner_{r}) AS winner, "
        f"get(offers, without_winner_{r}) AS without_winner, "
        f"get(offers, lowest_{r}).contract AS lowest, get(offers, without_lowest_{r}) AS without_lowest)"
        for r in rules
    )
    return (
        df.groupBy(*BOOK_DAY_KEY)
        .agg(
            expr("sort_array(collect_list(struct(contract, basis_rtn))) AS offers"),
            *map(expr, build_rule_exprs(position_aggs)),
        )
        .selectExpr(*BOOK_DAY_KEY, f"inline(array({', '.join(rule_structs)}))")
        .filter("winner.basis_rtn IS NOT NULL")
    )


def contract_exclusion(
    fallback_contracts: DataFrame, book_contracts: DataFrame
) -> DataFrame:
    """Compute each rule's Sharpe ratio with and without each of ``book_contracts``, on days priced in both cases.

    Days that share a winner, a lowest-scoring contract and the same fallback price availability are affected equally
    by any exclusion. Each such group is pre-aggregated once, and each exclusion pools those summary statistics
    instead of rescanning the daily rows.
    """
    fallback_cols = ("without_winner", "without_lowest")
    summary_sql = ", ".join(
        f"struct({sample_summary_sql('winner.basis_rtn')} AS unbarred, {sample_summary_sql(f'{name}.basis_rtn')} AS barred, "
        f"count_if({name}.contract <> winner.contract) AS n_changed) AS {name}"
        for name in ("winner", *fallback_cols)
    )
    group_exprs = [
        "winner.contract AS chosen",
        "lowest",
        *(f"{name}.basis_rtn IS NULL AS no_{name}" for name in fallback_cols),
    ]
    group_summaries = (
        fallback_contracts.groupBy("book_id", "hedge_rule", *map(expr, group_exprs))
        .agg(expr(f"struct({summary_sql}) AS outcomes"))
        .groupBy("book_id", "hedge_rule")
        .agg(
            expr("sort_array(collect_list(struct(chosen, lowest, outcomes))) AS groups")
        )
    )
    outcome_sql = (
        "CASE barred_contract WHEN days.lowest THEN days.outcomes.without_lowest "
        "WHEN days.chosen THEN days.outcomes.without_winner ELSE days.outcomes.winner END"
    )
    sum_template = "aggregate({}, 0L, (total, n) -> total + n)"
    return (
        fan_out(
            book_contracts.selectExpr("book_id", "contract AS barred_contract"),
            group_summaries,
            "book_id",
        )
        .selectExpr(
            "*",
            f"filter(transform(groups, days -> {outcome_sql}), days -> days.barred.n > 0) AS priced",
        )
        .filter("size(priced) > 0")
        .selectExpr(
            "book_id",
            "barred_contract",
            "hedge_rule",
            f"{sum_template.format('priced.barred.n')} AS n_days",
            f"{sum_template.format('priced.n_changed')} AS n_changed",
            f"{pooled_sharpe_ratio_sql('priced.unbarred')} AS sharpe_full",
            f"{pooled_sharpe_ratio_sql('priced.barred')} AS sharpe_barred",
        )
    )


def regime_performance(
    common_basis: DataFrame, books: DataFrame, misc_series: DataFrame
) -> DataFrame:
    """Compute each rule's Sharpe ratio and mean excess return over duration matching, per volatility regime.

    Each day uses the latest prior value of the book's volatility index. The regime is that value's tercile over the
    full series, so it has look-ahead bias and is descriptive rather than tradable.
    """
    vol_window = Window.partitionBy("vol_code")
    tercile = floor(
        (rank().over(vol_window.orderBy("quote_value")) - 1)
        * len(REGIMES)
        / count("*").over(vol_window)
    )
    vol_levels = (
        misc_series.withColumnRenamed("series", "vol_code")
        .join(books.select("vol_code").distinct(), "vol_code", "left_semi")
        .select(
            "vol_code",
            "trade_date",
            struct("quote_value", tercile.alias("third")).alias("vol"),
        )
    )
    book_vol = fan_out(
        books.select("book_id", "vol_code"), vol_levels, "vol_code"
    ).drop("vol_code")
    # Volatility rows have a null hedge_rule, so they sort after same-day returns and only forward-fill later days.
    fill_window = expanding_window(
        Window.partitionBy("book_id").orderBy(
            "trade_date", asc_nulls_last("hedge_rule")
        )
    )
    return (
        common_basis.select(*BOOK_DAY_KEY, "hedge_rule", "basis_rtn")
        .unionByName(
            repartition_by_input_size(book_vol, "book_id"), allowMissingColumns=True
        )
        .withColumn("vol", last("vol", ignorenulls=True).over(fill_window))
        .filter("hedge_rule IS NOT NULL AND vol IS NOT NULL")
        .selectExpr(
            "*",
            f"max(IF(hedge_rule = 'match', basis_rtn, NULL)) {OVER_BOOK_DAY} AS match_rtn",
        )
        .groupBy(
            "book_id",
            lit(list(REGIMES))[col("vol.third")].alias("regime"),
            "hedge_rule",
        )
        .agg(
            expr("count(*) AS n_days"),
            expr("avg(vol.quote_value) AS mean_vol"),
            sharpe_ratio("basis_rtn").alias("sharpe"),
            expr("avg(basis_rtn - match_rtn) AS mean_excess"),
        )
    )
