"""The eligible hedge contracts for each book and their data coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hedgerow.functions.statistics import date_range
from hedgerow.operators.combine import union_by_name


def book_contracts(books: DataFrame, hedge_universe: DataFrame) -> DataFrame:
    """Return the distinct tickers listed by each book in ``books``, excluding the book's own index."""
    listings = hedge_universe.selectExpr("book_id", "ticker AS contract").distinct()
    return listings.join(books.select("book_id", "index_code"), "book_id").filter(
        "contract <> index_code"
    )


def get_referenced_names(books: DataFrame, book_contracts: DataFrame) -> DataFrame:
    """Return the distinct ``feed`` and ``name`` of every contract, index code and auxiliary series used by a book."""
    names = union_by_name(
        book_contracts.selectExpr(
            "explode(array('futures_prices', 'futures_risk')) AS feed",
            "contract AS name",
        ),
        books.selectExpr("'index_quotes' AS feed", "index_code AS name"),
        books.selectExpr(
            "'aux_quotes' AS feed",
            "explode(array(benchmark_code, rate_code, vol_code)) AS name",
        ),
    )
    return names.dropna().distinct()


def largest_book(book_contracts: DataFrame) -> DataFrame:
    """Return one row with the largest book's contract count (``n_contracts``) and the total (``n_listings``)."""
    book_sizes = book_contracts.groupBy("book_id").count()
    return book_sizes.selectExpr(
        "coalesce(max(count), 0) AS n_contracts",
        "coalesce(sum(count), 0) AS n_listings",
    )


def find_large_books(book_contracts: DataFrame, max_contracts: int) -> DataFrame:
    """Return the ``book_id`` of each book that lists more than ``max_contracts`` contracts."""
    return (
        book_contracts.groupBy("book_id")
        .count()
        .filter(f"count > {max_contracts}")
        .select("book_id")
    )


def popular_contracts(
    book_contracts: DataFrame, max_books: int, most_popular: int = 1000
) -> DataFrame:
    """Return each ``contract`` in more than ``max_books`` books with at least ``1 / most_popular`` of all listings.

    The share threshold limits the result to at most ``most_popular`` contracts.
    """
    n_listings = book_contracts.selectExpr("count(*)").scalar()
    frequent_contracts = (
        book_contracts.groupBy("contract").count().filter(f"count > {max_books}")
    )
    return frequent_contracts.filter(col("count") * most_popular >= n_listings).select(
        "contract"
    )


def compute_contract_coverage(futures_levels: DataFrame) -> DataFrame:
    """Return the count and date range of the days on which each contract has a duration."""
    with_duration = futures_levels.filter("ctd_dur IS NOT NULL")
    return with_duration.groupBy("contract").agg(
        expr("count(*) AS n_days"), *date_range()
    )


def build_load_report(book_contracts: DataFrame, loaded_prices: DataFrame) -> DataFrame:
    """Report the book count, raw price row count and date range of every listed contract, even if it has no prices."""
    book_counts = book_contracts.groupBy("contract").agg(expr("count(*) AS n_books"))
    price_stats = (
        loaded_prices.selectExpr("contract", "date(quote_ts) AS trade_date")
        .groupBy("contract")
        .agg(expr("count(*) AS n_rows"), *date_range())
    )
    return book_counts.join(price_stats, "contract", "left").fillna({"n_rows": 0})
