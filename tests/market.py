"""Builders for test input tables. All tickers, prices and corrupt records are synthetic."""

import itertools
import math
import random
from collections.abc import Callable
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hedgerow.functions.tickers import CONVEXITY_FIELD, DURATION_FIELD
from hedgerow.sources.inputs import INPUT_SCHEMAS, FEEDS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def weekdays(count: int, start: date = date(2024, 1, 1)) -> list[date]:
    days = (start + timedelta(days=offset) for offset in itertools.count())
    return list(itertools.islice((day for day in days if day.weekday() < 5), count))


class MarketBuilder:
    """Collects raw rows, assigns sequential quote IDs and writes the rows as input tables."""

    def __init__(self):
        self.rows = {name: [] for name in INPUT_SCHEMAS}
        self._ids = itertools.count(1)

    def quote(
        self, feed, ticker, day, value, field=None, hour=16, received=None, copies=1
    ):
        quote_ts = day and datetime.combine(day, time(hour))
        row = {
            "quote_id": next(self._ids),
            "quote_ts": quote_ts,
            "ticker": ticker,
            "px_last": value,
            "field_name": field,
            "field_value": value,
            "received_at": received
            or (quote_ts or datetime(2024, 6, 1)) + timedelta(hours=3),
        }
        self.rows[feed] += [row] * copies

    def future(
        self, ticker, day, px=None, duration=None, convexity=None, **quote_kwargs
    ):
        if px is not None:
            self.quote("futures_prices", ticker, day, px, **quote_kwargs)
        for field, value in ((DURATION_FIELD, duration), (CONVEXITY_FIELD, convexity)):
            if value is not None:
                self.quote("futures_risk", ticker, day, value, field, **quote_kwargs)

    def index(self, code, day, px=None, duration=None, spread=None, **quote_kwargs):
        for suffix, value in (("TRUU", px), ("MD", duration), ("OAS", spread)):
            if value is not None:
                self.quote(
                    "index_quotes", f"{code}{suffix} Index", day, value, **quote_kwargs
                )

    def book(self, book_id, index_code, contracts, benchmark=None, rate=None, vol=None):
        book = {
            "book_id": book_id,
            "index_code": index_code,
            "benchmark_code": benchmark,
            "rate_code": rate,
        }
        self.rows["books"].append(book | {"vol_code": vol})
        self.rows["hedge_universe"] += [
            {"book_id": book_id, "ticker": ticker} for ticker in contracts
        ]

    def write(
        self,
        data_dir: Path,
        part: int = 0,
        keep: Callable[[dict], bool] = lambda row: True,
    ) -> str:
        """Write one Parquet part file per feed, filtered by ``keep``, and overwrite the other tables in full."""
        for name, columns in INPUT_SCHEMAS.items():
            rows = (
                list(filter(keep, self.rows[name]))
                if name in FEEDS
                else self.rows[name]
            )
            schema = pa.schema(
                [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
            )
            table_dir = Path(data_dir) / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(rows, schema),
                table_dir / f"{part if name in FEEDS else 0}.parquet",
            )
        return str(data_dir)


def make_edge_case_market(seed: int = 7, gap_rate: float = 0.06) -> MarketBuilder:
    """Build a year of quotes for a few books, with the gaps, ties, zeros and corrupt records that jobs must handle."""
    rng, market = random.Random(seed), MarketBuilder()
    days = sorted(
        [*weekdays(261), date(2024, 3, 9), date(2024, 8, 17), date(2024, 8, 18)]
    )

    def maybe_null(value):
        return None if rng.random() < gap_rate / 2 else value

    def random_walk(level, tick, dates):
        for day in dates:
            level += rng.randint(-20, 20) * tick
            if rng.random() > gap_rate:
                yield day, level

    def add_jitter(centre):
        # Steps of 0.25 often produce exact ties, exact matches and durations that sum to 0.
        return centre + rng.randint(-3, 3) / 4

    for root, duration, dates in [
        ("AA02", 2, days),
        ("AA05", 4.5, days),
        ("AA10", 6, days[20:]),
        ("AA30", 60, days[40:]),
        ("aa05", 5, days[100:]),
        ("ÉÉ07", 5.5, days[10:240]),
        ("EARLY", 5, days[:70]),
        ("LATE", 4, days[225:]),
        ("BRIEF", 5, days[50:52]),
    ]:
        for day, px in random_walk(110.0, 1 / 64, dates):
            values = (
                maybe_null(px),
                maybe_null(add_jitter(duration)),
                maybe_null(duration / 10),
            )
            market.future(f"{root} Fut", day, *values)
            if root == "AA05":
                market.future("AA05M Fut", day, *values)
    for i, (day, px) in enumerate(random_walk(100.0, 1 / 32, days)):
        market.future("FLAT Fut", day, 101.1, 3.3, 0.3)
        market.future("OPENS Fut", day, px if i > 45 else 100.1, add_jitter(5), 0.5)
        market.future(
            "STALE Fut", day, 99.7 if 80 < i < 130 else 200 - px, add_jitter(7), 0.7
        )
        market.future("NODUR Fut", day, px * 1.5, None, 0.5)
        market.future("NOCNVX", day, px + i / 16, add_jitter(4), None)
    market.future("ONCE Fut", days[30], 100.0, 5.0, 0.5)

    for code, duration, dates in [
        ("IX1", 5, days),
        ("MDOAS", 3, days[60:]),
        ("NEG", -2, days[:150]),
    ]:
        for day, level in random_walk(2000.0, 1 / 8, dates):
            market.index(
                code,
                day,
                maybe_null(level),
                maybe_null(add_jitter(duration)),
                maybe_null(0.4),
            )
    for root, level, tick in [
        ("TREND", 1000.0, 1 / 4),
        ("STILL", 50.0, 0),
        (".RATE30", 6.0, 1 / 512),
    ]:
        for day, value in random_walk(level, tick, days):
            market.quote("aux_quotes", f"{root} Index", day, value)

    _add_dirty_quotes(market, rng, days)
    market.book(
        1,
        "IX1",
        ["AA02", "AA05", "AA05", "AA05M", "AA10", "AA30", "IX1", None],
        "TREND",
        ".RATE30",
        "TREND",
    )
    market.book(
        2,
        "IX1",
        ["AA02", "AA10", "aa05", "ÉÉ07", "STALE", " AA05", "UNQUOTED", ""],
        "TREND",
        ".RATE30",
    )
    market.book(
        3,
        "MDOAS",
        ["FLAT", "OPENS", "NODUR", "NOCNVX", "AA05", "LATE"],
        "STILL",
        ".RATE30",
        "STILL",
    )
    market.book(4, "NEG", ["AA02", "AA05", "BRIEF", "ONCE"], None, ".UNQUOTED")
    market.book(5, "IX1", ["EARLY", "LATE"], "TREND", None, ".RATE30")
    market.book(6, "IX1", ["AA10"], "TREND", "STILL", "UNQUOTED")
    market.book(7, "UNQUOTED", ["AA02", "OPENS"], "UNQUOTED", ".RATE30")
    market.book(8, "IX1", ["FLAT"], "TREND", ".RATE30")
    market.book(9, "IX1", [], "TREND", ".RATE30")
    market.rows["hedge_universe"] += [
        {"book_id": None, "ticker": "AA02"},
        {"book_id": 99, "ticker": "STRAY"},
    ]
    for rows in market.rows.values():
        rng.shuffle(rows)
    return market


def _add_dirty_quotes(
    market: MarketBuilder, rng: random.Random, days: list[date]
) -> None:
    late_arrival_ts = datetime(2024, 12, 20, 9)
    for feed in FEEDS:
        for row in rng.sample(market.rows[feed], 40):
            row["received_at"] += timedelta(days=rng.randint(1, 200))
        for row in rng.sample(
            [row for row in market.rows[feed] if row["ticker"][0] in "AIT."], 24
        ):
            ticker = row["ticker"]
            day = row["quote_ts"].date()
            value = row["field_value"]
            field = row["field_name"]
            market.rows[feed].append(row)
            market.quote(
                feed,
                ticker,
                day,
                value + 0.25,
                field,
                hour=rng.choice([9, 16, 23]),
                received=late_arrival_ts,
            )
            market.quote(
                feed,
                ticker,
                day,
                rng.choice([None, math.nan, math.inf, -math.inf]),
                field,
                hour=23,
                copies=2,
            )
        for ticker in (
            None,
            "",
            " AA05 Fut",
            "AA05\u00a0Fut",
            "AA05 Alt",
            "MD Index",
            "X" * 1200 + " Fut",
            "a/b=c%",
        ):
            market.quote(feed, ticker, days[12], 4.0, DURATION_FIELD, hour=20)
        market.quote(feed, "AA05 Fut", None, 4.0, DURATION_FIELD)
    market.quote("futures_risk", "AA05 Fut", days[14], 999.0, "PX_LAST", hour=23)
    market.quote("futures_risk", "AA05 Fut", days[14], 999.0, None, hour=23)
    market.future("AA10 Alt", days[33], 111.0, 6.5, 0.6, hour=22)
    market.future("AA02 Fut", days[90], 0.0, 2.0, 0.2, hour=22)
    market.future("EARLY Fut", days[70], 0.0, 5.0, 0.5)
    market.future("AA10 Fut", days[140], 1100.0, 6.0, 0.6, hour=22)
    market.future("OPENS Fut", days[150], 100.0, 5.0, 0.5, hour=21)
    market.future(
        "OPENS Fut", days[150], duration=0.0, hour=22, received=late_arrival_ts
    )
    market.future("AA02 Fut", date(1969, 12, 30), 108.0, 2.0, 0.2)
    market.index("IX1", days[200], 0.0, 0.0, 0.4, hour=22)
    market.quote("aux_quotes", "TREND Index", days[180], 0.0, hour=22)
