"""Selection of the lowest-scoring contract per book and day.

Scores within the tie tolerance of the minimum are treated as tied. Null scores are ignored.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hedgerow.settings import TIE_TOLERANCE

BOOK_DAY_KEY = ["book_id", "trade_date"]
OVER_BOOK_DAY = "OVER (PARTITION BY book_id, trade_date)"


def select_lowest_with_ties(candidates: DataFrame, score: str) -> DataFrame:
    """Select all candidates tied for the lowest ``score``, adding ``n_tied`` and ``first_tied`` (by contract name)."""
    # Adding index_code leaves the groups unchanged, but avoids a shuffle after a join on index and day.
    partition_keys = [
        key for key in (*BOOK_DAY_KEY, "index_code") if key in candidates.columns
    ]
    over_clause = f"OVER (PARTITION BY {', '.join(partition_keys)})"
    return (
        candidates.selectExpr("*", f"min({score}) {over_clause} AS _lowest")
        .filter(f"{score} <= _lowest + {TIE_TOLERANCE}D")
        .selectExpr(
            *candidates.columns,
            f"count(*) {over_clause} AS n_tied",
            f"min(contract) {over_clause} AS first_tied",
        )
    )


def select_lowest(candidates: DataFrame, score: str) -> DataFrame:
    """Select the candidate with the lowest ``score``, breaking ties by contract name."""
    return (
        select_lowest_with_ties(candidates, score)
        .filter("contract = first_tied")
        .drop("n_tied", "first_tied")
    )


def select_lowest_per_rule(
    candidates: DataFrame, scores: Mapping[str, str]
) -> DataFrame:
    """Like `select_lowest`, for each rule in ``scores``, which maps rule names to the SQL expressions to minimise.

    Selected rows keep their columns and gain ``hedge_rule`` and ``score``. All rules share one shuffle and one sort.
    """
    rules = list(scores)
    winner_columns = [f"_winner_{rule}" for rule in rules]
    rule_structs = ", ".join(
        f"struct('{r}' AS hedge_rule, _score_{r} AS score, _winner_{r} AS _winner)"
        for r in rules
    )
    tiebreak_template = f"min(IF(_score_{{0}} <= _lowest_{{0}} + {TIE_TOLERANCE}D, contract, NULL)) {OVER_BOOK_DAY}"
    scored = candidates.selectExpr(
        "*", *(f"{score} AS _score_{rule}" for rule, score in scores.items())
    )
    # Drop null scores before the sort. With multiple rules, too few rows have all scores null to justify the filter.
    eligible = (
        scored.filter(f"_score_{rules[0]} IS NOT NULL") if len(rules) == 1 else scored
    )
    return (
        eligible.selectExpr(
            "*",
            *(
                f"min(_score_{rule}) {OVER_BOOK_DAY} AS _lowest_{rule}"
                for rule in rules
            ),
        )
        .selectExpr(
            "*",
            *(f"{tiebreak_template.format(rule)} AS _winner_{rule}" for rule in rules),
        )
        .filter(f"contract IN ({', '.join(winner_columns)})")
        .selectExpr(*candidates.columns, f"inline(array({rule_structs}))")
        .filter("contract = _winner")
        .drop("_winner")
    )
