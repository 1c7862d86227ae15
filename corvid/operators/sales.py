"""Game-sales rankings and retail daily sales.

Publisher totals are skewed (a few publishers hold most rows), so every
measure is a combinable aggregate: Spark sums per partition before the
shuffle, and a hot publisher costs one row per partition, not a third of the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.operators.ranking import top_k


def _date(value: str | dt.date):
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def released_between(games: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows released in the closed range; NULL dates never match.  Pushed into the scan."""
    return games.filter(F.col("release_date").between(_date(start), _date(end)))


def publisher_year_totals(games: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One pass over the releases in range: per (publisher, release year) the summed
    regional and global sales and the number of rows without regional sales.

    Every publisher-level answer below is derived from this small table, so the
    sales table is scanned and shuffled (after map-side combining) once.
    """
    return (
        released_between(games, start, end)
        .groupBy("publisher", F.year("release_date").alias("year"))
        .agg(
            F.sum("na_sales").alias("na_total"),
            F.sum("total_sales").alias("global_total"),
            F.count_if(F.col("na_sales").isNull()).alias("missing_count"),
        )
    )


def publisher_totals(year_totals: DataFrame) -> DataFrame:
    """North-American sales per publisher (text compared exactly; NULL publishers form
    one group; NULL when no row has a figure) and the rows lacking one."""
    return year_totals.groupBy("publisher").agg(
        F.sum("na_total").alias("total_na_sales"), F.sum("missing_count").alias("missing_count")
    )


def top_publisher(totals: DataFrame) -> DataFrame:
    """The one publisher with the largest non-NULL total; ties to the first name."""
    candidates = totals.filter(F.col("publisher").isNotNull() & F.col("total_na_sales").isNotNull())
    return top_k(candidates, [F.desc("total_na_sales"), F.asc("publisher")], 1)


def missing_sales_count(top: DataFrame) -> DataFrame:
    """Rows of the top publisher in range whose regional sales are NULL (rows, not titles)."""
    return top.select("publisher", "missing_count")


def top_publisher_years(year_totals: DataFrame) -> DataFrame:
    """The top publisher's regional and global sales per release year, rounded to 2 places.

    Each publisher carries its years as a list, one entry per year in range, so that
    choosing the top one needs no second pass over the sales.
    """
    totals = year_totals.groupBy("publisher").agg(
        F.sum("na_total").alias("total_na_sales"),
        F.collect_list(F.struct("year", "na_total", "global_total")).alias("years"),
    )
    return top_publisher(totals).select(F.inline("years")).select(
        "year", F.round("na_total", 2).alias("na_total"), F.round("global_total", 2).alias("global_total")
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Per order date: ``totalPrice`` = sum of price x count (a NULL factor adds nothing;
    NULL if nothing contributes) and ``totalCount`` = sum of counts.

    The same transformation runs in batch and on a stream.
    """
    return sales.groupBy("orderDate").agg(
        F.sum(F.col("productPrice") * F.col("productCount")).alias("totalPrice"),
        F.sum("productCount").cast("long").alias("totalCount"),
    )


def best_days(daily: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` dates with the largest ``totalPrice``; NULL totals excluded, ties to the earlier date."""
    return top_k(daily.filter(F.col("totalPrice").isNotNull()), [F.desc("totalPrice"), F.asc("orderDate")], k)


def customer_accounts(sales: DataFrame) -> DataFrame:
    """Per customer: order ``lines``, ``totalPrice`` and ``totalCount`` (as in ``daily_sales``) and the latest order date.

    The same transformation runs in batch and on a stream.
    """
    return sales.groupBy("customerId").agg(
        F.count("*").alias("lines"),
        F.sum(F.col("productPrice") * F.col("productCount")).alias("totalPrice"),
        F.sum("productCount").cast("long").alias("totalCount"),
        F.max("orderDate").alias("lastOrderDate"),
    )
