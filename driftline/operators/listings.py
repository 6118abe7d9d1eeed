"""The exchange's company listings, and reports that join them with prices and portfolios."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lower, trim, when

from driftline.functions.symbols import clean_symbol
from driftline.operators.versions import latest_per_key

UNKNOWN = "Unknown"
ALL = "ALL"


def get_latest_listings(companies: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the latest listing of each normalized, non-empty symbol."""
    listings = companies.select(
        clean_symbol("symbol").alias("symbol"), "listing_id", *columns
    )
    return latest_per_key(listings.filter("symbol != ''"), ["symbol"], ["listing_id"])


def coverage(
    companies: DataFrame, price_stats: DataFrame, members: DataFrame
) -> DataFrame:
    """Report listing, price and portfolio coverage for every symbol found in any of the inputs.

    `price_stats` has one row per symbol, with `n_dates` and `forecastable`.
    """
    portfolio_counts = members.groupBy("symbol").agg(expr("count(*) AS n_portfolios"))
    return (
        get_latest_listings(companies, "company_name")
        .join(price_stats, "symbol", "full")
        .join(portfolio_counts, "symbol", "full")
        .selectExpr(
            "symbol",
            "listing_id IS NOT NULL AS listed",
            "company_name",
            "coalesce(n_dates, 0) AS n_dates",
            "coalesce(n_portfolios, 0) AS n_portfolios",
            "coalesce(forecastable, false) AS forecastable",
        )
    )


def with_groups(df: DataFrame, companies: DataFrame, *group_cols: str) -> DataFrame:
    """Add `group_cols`, such as sector, from each symbol's latest listing. Missing or blank values become UNKNOWN."""
    joined = df.join(
        get_latest_listings(companies, *group_cols).drop("listing_id"), "symbol", "left"
    )
    return joined.withColumns(
        {name: _normalize_group_name(name) for name in group_cols}
    )


def roll_up_forecasts(forecasts: DataFrame, companies: DataFrame) -> DataFrame:
    """Roll up the worst-, average- and best-case percentages to industry, sector and market level."""
    return (
        with_groups(forecasts, companies, "sector", "industry")
        .rollup("sector", "industry")
        .agg(
            expr("count(*) AS n_symbols"),
            expr("min(worst_pct) AS worst_pct"),
            expr("avg(average_pct) AS average_pct"),
            expr("max(best_pct) AS best_pct"),
        )
        .selectExpr(
            "IF(sector IS NULL, 'market', IF(industry IS NULL, 'sector', 'industry')) AS grain",
            "*",
        )
        .fillna(ALL, ["sector", "industry"])
    )


def _normalize_group_name(column: str) -> Column:
    name = trim(column)
    return when(~lower(name).isin("", "n/a"), name).otherwise(UNKNOWN)
