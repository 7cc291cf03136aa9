"""Research constants and tunable parameters."""

from dataclasses import dataclass

SpanPair = tuple[int, int]

TRADING_DAYS = 252

# Scores within this tolerance are treated as tied, so floating-point error never decides a selection.
TIE_TOLERANCE = 1e-9

# A weight may violate its bound by this much and still be feasible.
BOUND_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Settings:
    """Signal and hedge parameters. Spans and windows are measured in rows, not calendar days.

    Attributes:
        crossover_pair: short and long span of the price-scaled crossover.
        grid_pairs: short and long spans of the volatility-scaled crossovers.
        smoothing_spans: spans used to smooth ratio scores before selection.
        vol_window: lookback window for the volatility used to size a trend position.
        rate_window: lookback window for the mortgage-rate change, and the span of its trend.
        payoff_window: window over which the payoff profiles sum profit.
        fixed_min_weight: minimum weight of either leg when the hedge contract is fixed.
        selected_min_weight: minimum weight of either leg when a rule selects the contract.
        trading_cost: cost of trading a future, as a fraction of the amount traded.
    """

    crossover_pair: SpanPair = (10, 100)
    grid_pairs: tuple[SpanPair, ...] = ((8, 32), (16, 64), (32, 128), (64, 256))
    smoothing_spans: tuple[int, ...] = (5, 20, 60, 120, 250)
    vol_window: int = 30
    rate_window: int = 30
    payoff_window: int = 30
    fixed_min_weight: float = 0.1
    selected_min_weight: float = 0.01
    trading_cost: float = 0.0001

    def __post_init__(self) -> None:
        if not all(
            1 <= short < long for short, long in (self.crossover_pair, *self.grid_pairs)
        ):
            raise ValueError("a span pair needs 1 <= short < long")
        if not self.grid_pairs or len({short for short, _ in self.grid_pairs}) < len(
            self.grid_pairs
        ):
            raise ValueError(
                "grid_pairs needs at least one pair, each with its own short span"
            )
        if min(self.smoothing_spans, default=1) < 1 or len(
            set(self.smoothing_spans)
        ) < len(self.smoothing_spans):
            raise ValueError("smoothing spans must be at least 1, with no repeats")
        if min(self.vol_window, self.rate_window, self.payoff_window) < 2:
            raise ValueError("windows must be at least 2")
        if not (
            0 <= self.fixed_min_weight <= 0.5 and 0 <= self.selected_min_weight <= 0.5
        ):
            raise ValueError(
                "two legs that sum to 1 need a least weight between 0 and 0.5"
            )

    @property
    def all_pairs(self) -> list[SpanPair]:
        """The crossover and grid span pairs, deduplicated."""
        return list(dict.fromkeys([self.crossover_pair, *self.grid_pairs]))


DEFAULTS = Settings()
