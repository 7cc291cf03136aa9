"""Table definitions that map each table to its operator and inputs. See the operator docstrings for table contents."""

import math
from functools import cached_property, partial, reduce

from hedgerow.operators import (
    basis,
    calendars,
    correlations,
    curves,
    direction,
    factors,
    hedges,
    league,
    linear,
    moments,
    panels,
    payoffs,
    performance,
    point_in_time,
    portfolios,
    quotes,
    replication,
    robustness,
    scores,
    selection,
    signals,
    turnover,
    universe,
)
from hedgerow.operators.combine import (
    fan_out_to_books,
    repartition_by_input_size,
    union_by_name,
)
from hedgerow.operators.packed import assign_tiles
from hedgerow.plans.workspace import Workspace, table, table_using
from hedgerow.sources.inputs import read_input

# Groups of tables that related jobs persist because they read them several times.
PANEL_TABLES = ("book_contracts", "futures_panel", "index_series")
CROSSOVER_TABLES = ("book_contracts", "crossover_signal")
LEVEL_TABLES = ("book_contracts", "futures_levels", "index_returns")

# A book with at most this many contracts has under 50,000 rows a year, which fits easily in one task.
CONTRACTS_PER_TASK = 128

# Each task sorts its books' daily rows several times. This many listings produce under 200,000 rows a year.
LISTINGS_PER_TASK = 512

# Fanning out a contract's series to this many books produces a few MB a year, which one task can easily write.
COPIES_PER_TASK = 256


class Tables(Workspace):
    """All research tables, exposed as lazily evaluated attributes."""

    @cached_property
    def _book_sizes(self):
        return universe.largest_book(self.book_contracts).first()

    @property
    def largest_book(self):
        """The maximum number of contracts in any book."""
        return self._book_sizes.n_contracts

    @property
    def book_tasks(self):
        """The task count for the books' daily rows. Books share series, so it cannot be inferred from input size."""
        return math.ceil(self._book_sizes.n_listings / LISTINGS_PER_TASK)

    @property
    def whole_books(self):
        """Whether every book is small enough to be processed in one task."""
        return self.largest_book <= CONTRACTS_PER_TASK

    @cached_property
    def popular_contracts(self):
        """The few hot keys: contracts listed by too many books to fan out in one task."""
        return [
            row.contract
            for row in universe.popular_contracts(
                self.book_contracts, COPIES_PER_TASK
            ).collect()
        ]

    # Inputs

    @table
    def books(self):
        return read_input(self.spark, self.data_dir, "books")

    @table
    def hedge_universe(self):
        return read_input(self.spark, self.data_dir, "hedge_universe")

    @table
    def price_quotes(self):
        return self._quotes("futures_prices")

    @table
    def futures_quotes(self):
        return union_by_name(self.price_quotes, self._quotes("futures_risk"))

    @table
    def index_quotes(self):
        return self._quotes("index_quotes")

    @table
    def aux_quotes(self):
        return self._quotes("aux_quotes")

    @table
    def all_quotes(self):
        return union_by_name(self.futures_quotes, self.index_quotes, self.aux_quotes)

    def _quotes(self, feed):
        return quotes.normalise_quotes(
            read_input(self.spark, self.data_dir, feed), feed
        )

    # Market data

    @table_using(lists=False)
    def clean_quotes(self):
        return quotes.clean_quotes(self.all_quotes)

    @table_using(lists=False)
    def quarantine(self):
        return quotes.quarantine(self.all_quotes)

    @table_using()
    def book_contracts(self):
        return universe.book_contracts(self.books, self.hedge_universe)

    @table_using(lists=False)
    def futures_panel(self):
        return panels.futures_panel(
            quotes.get_daily_closes(
                self.futures_quotes, ["ticker"], panels.FUTURES_FIELDS
            )
        )

    @table_using(lists=False)
    def index_series(self):
        return panels.index_series(self.index_quotes)

    @table_using(lists=False)
    def misc_series(self):
        return panels.misc_series(self.aux_quotes)

    @table_using()
    def futures_levels(self):
        closes = quotes.get_daily_closes(
            self.futures_quotes, ["ticker_root"], panels.FUTURES_FIELDS
        )
        return panels.futures_levels(closes, self.book_contracts)

    @table_using(lists=False)
    def index_levels(self):
        return panels.index_levels(self.index_quotes)

    @table_using()
    def contract_returns(self):
        if self.stores("contract_days"):
            return self.contract_days
        return panels.contract_returns(
            repartition_by_input_size(self.futures_levels, "contract")
        )

    @table_using(lists=False)
    def index_returns(self):
        if self.stores("index_levels"):
            return panels.index_returns(self.index_levels)
        return panels.index_returns(
            panels.index_levels(self.index_quotes, without=["oas"])
        )

    @table_using()
    def unquoted_days(self):
        return calendars.unquoted_days(
            self.book_contracts, self.futures_levels, self.whole_books
        )

    @table_using()
    def panel_returns(self):
        aligned = calendars.align_to_book_calendar(
            self.book_contracts,
            self.contract_returns,
            self.unquoted_days,
            whole_books=self.whole_books,
            popular=self.popular_contracts,
        )
        return calendars.panel_returns(aligned)

    # Trend signals

    @table_using("crossover_pair", lists=False)
    def crossover_signal(self):
        return signals.crossover_signal(
            self.futures_panel, self.settings.crossover_pair
        )

    @table_using("grid_pairs")
    def trend_grid(self):
        return signals.trend_grid(self.futures_levels, self.settings.grid_pairs)

    @table_using("grid_pairs")
    def contract_days(self):
        """Levels, returns and trend per contract and day. Reuses the persisted trend grid if available."""
        if self.stores("trend_grid"):
            trends = signals.ensemble_trend(self.trend_grid)
            return panels.contract_returns(
                signals.attach_ensemble_trend(self.futures_levels, trends)
            )
        return panels.contract_returns(
            signals.with_trend(self.futures_levels, self.settings.grid_pairs)
        )

    @table
    def ensemble_trend(self):
        return self.contract_days.filter("trend IS NOT NULL").select(
            "contract", "trade_date", "trend"
        )

    @table_using("grid_pairs")
    def direction_examples(self):
        return direction.build_training_examples(
            self.futures_levels, self.settings.grid_pairs
        )

    @table
    def rate_features(self):
        return signals.rate_features(
            self.misc_series, self.books, self.settings.rate_window
        )

    @table
    def short_breadth(self):
        return signals.short_breadth(
            self.book_contracts, self.ensemble_trend, self.whole_books
        )

    @table
    def short_duration(self):
        return signals.short_duration(
            self.book_contracts,
            self.contract_days,
            self.index_returns,
            self.whole_books,
        )

    # Benchmark replication

    @table_using("crossover_pair", "vol_window", lists=False)
    def sized_signals(self):
        return replication.sized_signals(
            self.crossover_signal, self.settings.vol_window
        )

    @table_using("crossover_pair", "vol_window")
    def inverse_vol_weights(self):
        return replication.inverse_vol_weights(self.book_contracts, self.sized_signals)

    @table
    def trend_portfolio(self):
        return replication.trend_portfolio(
            self.book_contracts, self.sized_signals, self.whole_books
        )

    @table
    def replicas(self):
        return replication.replicas(self.trend_portfolio, self.books, self.misc_series)

    @table_using("crossover_pair", "vol_window")
    def trend_replication(self):
        return replication.trend_replication(self.replicas)

    @table
    def replication_correlation(self):
        return replication.replication_correlation(self.trend_replication)

    @table
    def rate_payoff_profile(self):
        window = self.settings.payoff_window
        return payoffs.build_rate_payoff_profile(
            self.books, self.index_series, self.rate_features, window
        )

    @table
    def trend_payoff_profile(self):
        return payoffs.build_trend_payoff_profile(
            self.replicas, self.settings.payoff_window
        )

    # Unbounded hedges, in duration-scaled units

    @table
    def bps_legs(self):
        return hedges.bps_legs(
            self.book_contracts, self.futures_panel, self.index_series, self.whole_books
        )

    @table
    def neutral_hedges(self):
        return hedges.neutral_hedges(self.bps_legs)

    @table_using()
    def hedge_weights(self):
        return hedges.hedge_weights(self.neutral_hedges)

    @table
    def matched_legs(self):
        return selection.matched_legs(self.bps_legs)

    @table_using()
    def matched_contract(self):
        return selection.matched_contract(self.matched_legs)

    @table
    def constant_basis_bps(self):
        return basis.constant_basis_bps(self.neutral_hedges)

    @table
    def held_matches(self):
        return basis.held_matches(self.matched_legs, self.futures_panel)

    @table
    def adaptive_basis(self):
        return basis.adaptive_basis(self.held_matches)

    @table
    def basis_spreads(self):
        if self.stores("cumulative_spread"):
            return self.cumulative_spread.drop("cum_spread")
        return basis.basis_spreads(self.constant_basis_bps, self.adaptive_basis)

    @table
    def cumulative_spread(self):
        return curves.cumulative_spread(
            basis.basis_spreads(self.constant_basis_bps, self.adaptive_basis)
        )

    @table
    def basis_sharpe(self):
        return performance.basis_sharpe(self.basis_spreads)

    # Bounded hedges, in percent returns

    @table
    def return_legs(self):
        return hedges.return_legs(
            self.book_contracts,
            self.contract_returns,
            self.index_returns,
            self.whole_books,
            self.popular_contracts,
        )

    @table
    def bounded_hedges(self):
        return hedges.bounded_hedges(self.return_legs, self.settings.fixed_min_weight)

    @table_using("fixed_min_weight")
    def bounded_hedge_weights(self):
        return hedges.bounded_hedge_weights(self.bounded_hedges)

    @table_using("fixed_min_weight")
    def constant_basis_return(self):
        return basis.constant_basis_return(self.bounded_hedges)

    @table
    def cumulative_basis(self):
        return curves.cumulative_basis(self.constant_basis_return)

    @table
    def convexity_vs_exposure(self):
        return performance.convexity_vs_exposure(
            self.constant_basis_return, self.futures_levels
        )

    # Selection by trend alone

    @table
    def weakest_legs(self):
        contract_days = self.contract_days.drop("px", "ctd_cnvx", "bps")
        return selection.weakest_legs(
            self.book_contracts, contract_days, self.whole_books
        )

    @table
    def weakest_trend(self):
        return selection.weakest_trend(self.weakest_legs)

    @table
    def trend_basis(self):
        return basis.trend_basis(
            self.weakest_trend,
            self.books,
            self.index_returns,
            self.settings.selected_min_weight,
        )

    @table
    def cumulative_trend_basis(self):
        return curves.basis_comparison(
            self.constant_basis_return, self.trend_basis, "Trend", self.whole_books
        )

    @table
    def trend_short_leg(self):
        return curves.short_leg_comparison(
            self.panel_returns,
            self.weakest_legs,
            bps="bps_complete",
            common_only=True,
            whole_books=self.whole_books,
        )

    # Selection by duration, or by trend and duration

    @cached_property
    def _candidates_by_size(self):
        """Hedge candidates, split into one DataFrame for books that fit in a task and one for any larger books."""
        contract_days = panels.encode_returns_as_prices(self.contract_days)
        align_options = {
            "popular": self.popular_contracts,
            "within_index": True,
            "n_tasks": self.book_tasks,
        }

        def build_candidates(contracts, unquoted_days, whole_books):
            aligned = calendars.align_to_book_calendar(
                contracts,
                contract_days,
                unquoted_days,
                self.index_returns,
                whole_books,
                **align_options
            )
            return scores.build_hedge_candidates(
                panels.decode_returns_from_prices(aligned)
            )

        per_book_tables = (self.book_contracts, self.unquoted_days)
        if self.whole_books:
            return [build_candidates(*per_book_tables, whole_books=True)]
        large_books, contract_days = self.keep(
            universe.find_large_books(self.book_contracts, CONTRACTS_PER_TASK)
        ), self.keep(contract_days)
        return [
            build_candidates(
                *(
                    df.join(large_books, "book_id", "left_anti")
                    for df in per_book_tables
                ),
                whole_books=True
            ),
            build_candidates(
                *(
                    df.join(large_books, "book_id", "left_semi")
                    for df in per_book_tables
                ),
                whole_books=False
            ),
        ]

    def from_candidates(self, *transforms):
        """Apply ``transforms`` to the hedge candidates in order. Each must process books independently.

        Small books need no further shuffle, regardless of the size of the other books.
        """
        return union_by_name(
            *(
                reduce(lambda df, transform: transform(df), transforms, candidates)
                for candidates in self._candidates_by_size
            )
        )

    @table
    def candidates(self):
        return self.from_candidates()

    def choices(self, *rules, then=()):
        """Select contracts using the named rules, then apply any transforms in ``then``."""
        return self.from_candidates(partial(selection.rule_choices, rules=rules), *then)

    def basis_of(self, *rules, more_columns=(), then=()):
        """Compute basis returns for the named rules, then apply any transforms in ``then``."""

        def compute_basis(choices):
            return basis.rule_basis(
                hedges.sized_hedges(choices, self.settings.selected_min_weight),
                *more_columns
            )

        return self.choices(*rules, then=(compute_basis, *then))

    @property
    def ratio_rules(self):
        return selection.ratio_rules(self.settings.smoothing_spans)

    @property
    def all_rules(self):
        return [*selection.BASE_RULES, *self.ratio_rules]

    @table_using()
    def lagged_duration_match(self):
        return selection.lagged_duration_match(self.choices("match"))

    @table
    def hedge_rule_league(self):
        return self.basis_of(
            *self.all_rules,
            then=[partial(league.hedge_rule_league, n_rules=len(self.all_rules))]
        )

    # Robustness checks

    @table
    def common_basis(self):
        return self.basis_of(
            *self.all_rules,
            then=[partial(league.days_with_every_rule, n_rules=len(self.all_rules))]
        )

    @table
    def smoothing_frontier(self):
        spans = self.settings.smoothing_spans
        _, *rules = selection.ratio_rules(spans or [1])
        compute_frontier = partial(league.smoothing_frontier, n_rules=len(rules))
        frontier = self.basis_of(
            *rules, more_columns=["ctd_dur", "mod_dur"], then=[compute_frontier]
        )
        return frontier if spans else frontier.limit(0)

    @table
    def contract_exclusion(self):
        def with_fallbacks(candidates):
            return robustness.select_fallback_contracts(
                candidates, self.all_rules, self.settings.selected_min_weight
            )

        quoted_contracts = self.book_contracts.join(
            self.futures_levels.select("contract").distinct(), "contract", "left_semi"
        )
        return robustness.contract_exclusion(
            self.from_candidates(with_fallbacks), quoted_contracts
        )

    @table
    def regime_performance(self):
        return robustness.regime_performance(
            self.common_basis, self.books, self.misc_series
        )

    @table_using()
    def point_in_time_basis(self):
        choices = point_in_time.select_as_of_matches(
            self.book_contracts,
            self._quotes("futures_risk"),
            self.index_quotes,
            self.index_returns,
        )
        return point_in_time.with_weights_and_returns(choices, self.panel_returns)

    @table_using()
    def view_disagreements(self):
        return point_in_time.find_view_mismatches(self.point_in_time_basis)

    # Logistic rule vs. fixed contracts

    @table
    def logistic_choices(self):
        return self.choices("logistic").drop(
            "px", "ctd_cnvx", "bps_complete", "trend", "lag_gap", "mbs_rtn", "has_rtn"
        )

    @table
    def logistic_hedges(self):
        return hedges.sized_hedges(
            self.logistic_choices, self.settings.selected_min_weight
        )

    @table
    def selected_hedge_weights(self):
        return hedges.selected_hedge_weights(self.logistic_hedges)

    @table
    def score_basis(self):
        if self.stores("logistic_choices") or self.stores("logistic_hedges"):
            return basis.score_basis(self.logistic_hedges)
        size_hedges = partial(
            hedges.sized_hedges, min_weight=self.settings.selected_min_weight
        )
        return self.choices("logistic", then=[size_hedges, basis.score_basis])

    @table
    def cumulative_score_basis(self):
        return curves.basis_comparison(
            self.constant_basis_return, self.score_basis, whole_books=self.whole_books
        )

    @table
    def score_short_leg(self):
        return curves.short_leg_comparison(
            self.panel_returns, self.logistic_choices, whole_books=self.whole_books
        )

    @table
    def mean_duration_gap(self):
        return performance.mean_duration_gap(self.return_legs, self.logistic_choices)

    @table
    def sharpe_vs_gap(self):
        return performance.sharpe_vs_gap(
            self.cumulative_score_basis, self.mean_duration_gap
        )

    # Ratio rules vs. duration matching

    @table
    def span_choices(self):
        columns = [
            "book_id",
            "hedge_rule",
            "trade_date",
            "contract",
            "score",
            "quoted",
            "ctd_dur",
            "mod_dur",
        ]
        choices = self.choices("match", *self.ratio_rules, then=[turnover.with_match])
        return choices.select(*columns, *turnover.MATCH_COLUMNS)

    @table
    def score_selection(self):
        choices = (
            self.span_choices
            if self.stores("span_choices")
            else self.choices(*self.ratio_rules)
        )
        return selection.score_selection(choices)

    @table
    def selection_vs_match(self):
        # Backward compatibility: tables written by an earlier release lack these columns.
        match_columns = [
            name for name in turnover.MATCH_COLUMNS if name in self.span_choices.columns
        ]
        return turnover.selection_vs_match(
            turnover.duration_tracking(self.span_choices, *match_columns)
        )

    @table
    def duration_dispersion(self):
        return turnover.duration_dispersion(
            turnover.duration_tracking(self.span_choices)
        )

    def from_score_selection(self, *transforms):
        """Apply ``transforms`` to the ratio rules' selections, as `from_candidates` does to the candidates."""
        if self.stores("span_choices") or self.stores("score_selection"):
            return reduce(
                lambda df, transform: transform(df), transforms, self.score_selection
            )
        return self.choices(
            *self.ratio_rules, then=(selection.score_selection, *transforms)
        )

    @table
    def holding_periods(self):
        return self.from_score_selection(turnover.holding_periods)

    @table
    def holding_histogram(self):
        if self.stores("holding_periods"):
            return turnover.holding_histogram(self.holding_periods)
        return self.from_score_selection(
            turnover.holding_periods, turnover.holding_histogram
        )

    @table
    def turnover_summary(self):
        return turnover.turnover_summary(
            self.score_selection, self.holding_periods, self.duration_dispersion
        )

    # Correlations and fitted models

    def tiles_of(self, name, tile_size):
        """Assign the named table's packed series to tiles. Counting is skipped if every book fits in one task."""
        if self.whole_books:
            return assign_tiles(getattr(self, name), tile_size=None)
        return assign_tiles(getattr(self.store(name), name), tile_size)

    def moments_of(self, name, **options):
        """Compute pairwise moments for the named table's packed series."""
        return moments.pairwise_moments(
            self.tiles_of(name, moments.SERIES_PER_TILE), **options
        )

    def fit(self, solver, name, series_per_contract, *inputs):
        """Run a linear solver on the named table's packed series."""
        max_tiles = math.ceil(
            self.largest_book * series_per_contract / linear.SERIES_PER_TILE
        )
        return solver(
            self.tiles_of(name, linear.SERIES_PER_TILE), *inputs, most_tiles=max_tiles
        )

    @table_using("grid_pairs")
    def signal_series(self):
        return correlations.signal_series(self.trend_grid)

    @table
    def book_signal_series(self):
        return fan_out_to_books(self.book_contracts, self.signal_series)

    @table
    def signal_covariance(self):
        return correlations.covariance_matrix(self.moments_of("book_signal_series"))

    @table
    def signal_pca(self):
        return self.fit(
            factors.variance_ratios, "book_signal_series", len(self.settings.grid_pairs)
        )

    @table
    def signal_factor_loadings(self):
        return self.fit(
            factors.factor_loadings, "book_signal_series", len(self.settings.grid_pairs)
        )

    @table
    def strategy_panel(self):
        return correlations.strategy_panel(
            self.book_contracts,
            self.basis_spreads,
            self.crossover_signal,
            self.trend_replication,
        )

    @table
    def strategy_series(self):
        return correlations.strategy_series(
            self.book_contracts,
            self.basis_spreads,
            self.crossover_signal,
            self.trend_replication,
        )

    @table
    def strategy_correlation(self):
        return correlations.strategy_correlation(self.moments_of("strategy_series"))

    @table
    def cross_family_correlation(self):
        if self.stores("strategy_correlation"):
            return correlations.cross_family_correlation(self.strategy_correlation)
        cross_moments = self.moments_of(
            "strategy_series",
            prefixes=(correlations.BASIS_PREFIX, correlations.TREND_PREFIX),
        )
        return correlations.cross_family_correlation(
            correlations.strategy_correlation(cross_moments)
        )

    @table
    def rate_and_signal_series(self):
        return correlations.rate_and_signal_series(
            self.book_contracts, self.books, self.crossover_signal, self.rate_features
        )

    @table
    def signal_correlation(self):
        return correlations.correlation_matrix(
            self.moments_of("rate_and_signal_series")
        )

    @table
    def common_return_series(self):
        return portfolios.pack_common_returns(
            self.book_contracts, self.crossover_signal
        )

    @table
    def regression_days(self):
        return portfolios.regression_days(
            self.book_contracts, self.books, self.crossover_signal, self.misc_series
        )

    @table
    def training_series(self):
        return portfolios.training_series(
            self.book_contracts, self.crossover_signal, self.regression_days
        )

    @table
    def regression_coefficients(self):
        solver = partial(portfolios.regression_coefficients, keep=self.keep)
        return self.fit(solver, "training_series", 1, self.regression_days)
