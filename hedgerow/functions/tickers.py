"""Vendor naming conventions for tickers and fields."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring_index

# Vendor field names: last price, and duration and convexity of the cheapest-to-deliver (CTD) bond.
PRICE_FIELD = "PX_LAST"
DURATION_FIELD = "CONVENTIONAL_CTD_FORWARD_FRSK"
CONVEXITY_FIELD = "FUT_EQV_CNVX_NOTL"

# An index ticker is the index code plus a suffix for total-return level, modified duration or spread.
INDEX_SUFFIXES = {"px": "TRUU", "mod_dur": "MD", "oas": "OAS"}


def ticker_root(ticker: str = "ticker") -> Column:
    """Extract the text before the first space, without trimming or case folding."""
    return substring_index(ticker, " ", 1)


def index_code(root: str = "ticker_root") -> Column:
    """Strip the index suffix from a ticker root, or return an empty string if no suffix matches."""
    cases = " ".join(
        f"WHEN endswith({root}, '{suffix}') THEN left({root}, length({root}) - {len(suffix)})"
        for suffix in INDEX_SUFFIXES.values()
    )
    # Keep this non-nullable, or a downstream join pushes down a null check that re-parses each ticker several times.
    return expr(f"coalesce(CASE {cases} END, '')")


def contract_label_sql(*reserved: str) -> str:
    """Build SQL for a contract's label, adding a suffix if its name collides with a ``reserved`` series label."""
    return f"IF(contract IN ({', '.join(map(repr, reserved))}), contract || ' (contract)', contract)"
