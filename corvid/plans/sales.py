"""Game-sales and retail jobs over ``game_sales`` and ``retail_sales``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import sales
from corvid.plans.sqlutil import rounded
from corvid.sources.readers import read_table

START, END = "2006-01-01", "2015-12-31"
BEST_DAYS_K = 8


def _year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    games = read_table(spark, data_dir, "game_sales", ["publisher", "release_date", "total_sales", "na_sales"])
    return sales.publisher_year_totals(games, START, END)


def _top(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_publisher(sales.publisher_totals(_year_totals(spark, data_dir)))


def publisher_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.publisher_totals(_year_totals(spark, data_dir)).select("publisher", "total_na_sales")


def top_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top(spark, data_dir).select("publisher", "total_na_sales")


def top_publisher_missing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.missing_sales_count(_top(spark, data_dir))


def top_publisher_yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_publisher_years(_year_totals(spark, data_dir))


def retail_best_selling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    retail = read_table(spark, data_dir, "retail_sales", ["orderDate", "productPrice", "productCount"])
    best = sales.best_days(sales.daily_sales(retail), BEST_DAYS_K)
    return best.select("orderDate", F.col("totalPrice").alias("totalSales"))


_IN_RANGE = f"release_date BETWEEN DATE '{START}' AND DATE '{END}'"

_TOTALS = f"""totals AS (
  SELECT publisher, sum(na_sales) AS total_na_sales FROM game_sales WHERE {_IN_RANGE} GROUP BY publisher
),
top AS (
  SELECT publisher, total_na_sales FROM totals
  WHERE publisher IS NOT NULL AND total_na_sales IS NOT NULL
  ORDER BY total_na_sales DESC, publisher ASC LIMIT 1
)"""

PUBLISHER_REGION_TOTALS_SQL = f"WITH {_TOTALS} SELECT * FROM totals"

TOP_PUBLISHER_SQL = f"WITH {_TOTALS} SELECT * FROM top"

TOP_PUBLISHER_MISSING_SALES_SQL = f"""WITH {_TOTALS}
SELECT t.publisher, CAST(count(g.title) AS BIGINT) AS missing_count
FROM top t LEFT JOIN game_sales g ON g.publisher = t.publisher AND g.{_IN_RANGE} AND g.na_sales IS NULL
GROUP BY t.publisher"""

TOP_PUBLISHER_YEARLY_SALES_SQL = f"""WITH {_TOTALS}
SELECT CAST(year(g.release_date) AS INTEGER) AS year,
       {rounded("sum(g.na_sales)", 2)} AS na_total, {rounded("sum(g.total_sales)", 2)} AS global_total
FROM game_sales g JOIN top t ON g.publisher = t.publisher
WHERE g.{_IN_RANGE}
GROUP BY year(g.release_date)"""

RETAIL_DAILY_SALES_SQL = """SELECT orderDate, sum(productPrice * productCount) AS totalPrice,
       CAST(sum(productCount) AS BIGINT) AS totalCount
FROM retail_sales GROUP BY orderDate"""

RETAIL_BEST_SELLING_DAYS_SQL = f"""SELECT orderDate, totalPrice AS totalSales FROM ({RETAIL_DAILY_SALES_SQL})
WHERE totalPrice IS NOT NULL ORDER BY totalPrice DESC, orderDate ASC LIMIT {BEST_DAYS_K}"""

RETAIL_BEST_DAYS_WITH_COUNTS_SQL = f"""SELECT orderDate, totalPrice, totalCount FROM ({RETAIL_DAILY_SALES_SQL})
WHERE totalPrice IS NOT NULL ORDER BY totalPrice DESC, orderDate ASC LIMIT {BEST_DAYS_K}"""
