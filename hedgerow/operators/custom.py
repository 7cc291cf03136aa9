"""Apply a user-defined pandas function to each daily series."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

EPISODE_SCHEMA = (
    "contract string, short_window int, long_window int, "
    "start_date date, end_date date, position int, n_days bigint, total_bps double"
)


def apply_per_series(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[..., pd.DataFrame],
    schema: str,
    parameter_sets: Sequence[Mapping[str, Any]] = ({},),
) -> DataFrame:
    """Call ``function(history, **parameters)`` for each series and parameter set, and concatenate the results.

    ``history`` is a copy of the series sorted by date. Pass daily rows rather than raw quotes, so that its size is
    bounded by the number of days. The function may return any number of rows. ``schema`` is the output schema; any
    key or parameter columns in it are filled in automatically. Each series is shuffled once for all parameter sets.
    """
    output_columns = df.sparkSession.createDataFrame([], schema).columns

    def apply_to_group(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
        history = series.sort_values("trade_date", ignore_index=True)
        results, row_metadata = [], []
        for parameters in parameter_sets:
            if len(result := function(history.copy(), **parameters)):
                results.append(result)
                row_metadata += [{**dict(zip(keys, key)), **parameters}] * len(result)
        if not results:
            return pd.DataFrame(columns=output_columns)
        combined = pd.concat(results, ignore_index=True)
        return pd.DataFrame(
            {
                name: (
                    combined[name]
                    if name in combined
                    else [metadata[name] for metadata in row_metadata]
                )
                for name in output_columns
            }
        )

    return df.groupBy(*keys).applyInPandas(apply_to_group, schema)


def position_episodes(
    history: pd.DataFrame, short_window: int, long_window: int
) -> pd.DataFrame:
    """Return one row per run of consecutive days that a crossover rule stays long or short.

    This is an example function for `apply_per_series`.
    """
    rebased_prices = history["px"] - history["px"].iloc[0]
    short_ema, long_ema = (
        rebased_prices.ewm(span=span, adjust=False).mean()
        for span in (short_window, long_window)
    )
    positions = np.append(
        0, np.sign(short_ema.to_numpy() - long_ema.to_numpy())[:-1]
    ).astype(int)
    boundaries = np.flatnonzero(np.diff(positions, prepend=np.nan, append=np.nan))
    is_invested = positions[boundaries[:-1]] != 0
    starts = boundaries[:-1][is_invested]
    stops = boundaries[1:][is_invested]
    dates = history["trade_date"].to_numpy()
    return pd.DataFrame(
        {
            "start_date": dates[starts],
            "end_date": dates[stops - 1],
            "position": positions[starts],
            "n_days": stops - starts,
            "total_bps": np.add.reduceat(
                positions * history["px_bps"].to_numpy(), boundaries[:-1]
            )[is_invested],
        }
    )
