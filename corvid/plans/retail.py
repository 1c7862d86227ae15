"""Retail jobs over whole orders and customers of ``retail_sales``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.operators import baskets
from corvid.plans.sqlutil import rounded
from corvid.sources.readers import read_table

MIN_ORDERS = 3
RECOMMENDED = 5


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products found in the same order more often than chance, for bundles and recommendations."""
    sales = read_table(spark, data_dir, "retail_sales", ["orderId", "productId", "productCount"])
    return baskets.products_bought_together(sales, MIN_ORDERS)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers won in a month order again in each later month."""
    return baskets.customer_retention(read_table(spark, data_dir, "retail_sales", ["customerId", "orderDate"]))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products to offer each customer next, from what customers with similar purchases bought."""
    sales = read_table(spark, data_dir, "retail_sales", ["customerId", "productId", "productCount"])
    return baskets.product_recommendations(sales, RECOMMENDED)


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH b AS (
  SELECT DISTINCT orderId, productId FROM retail_sales WHERE productCount > 0
), p AS (SELECT productId, CAST(count(*) AS BIGINT) AS orders FROM b GROUP BY productId),
pairs AS (
  SELECT x.productId AS product_a, y.productId AS product_b, CAST(count(*) AS BIGINT) AS orders
  FROM b x JOIN b y ON x.orderId = y.orderId AND x.productId < y.productId
  GROUP BY 1, 2 HAVING count(*) >= {MIN_ORDERS}
)
SELECT product_a, product_b, pairs.orders, a.orders AS orders_a, c.orders AS orders_b,
       CAST(pairs.orders AS DOUBLE) * (SELECT count(DISTINCT orderId) FROM b) / (CAST(a.orders AS DOUBLE) * c.orders) AS lift
FROM pairs JOIN p a ON a.productId = product_a JOIN p c ON c.productId = product_b"""

CUSTOMER_RETENTION_SQL = """WITH active AS (
  SELECT DISTINCT customerId, CAST(date_trunc('month', orderDate) AS DATE) AS month FROM retail_sales
), won AS (SELECT customerId, min(month) AS cohort FROM active GROUP BY customerId),
size AS (SELECT cohort, count(*) AS cohortCustomers FROM won GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS monthsAfter, CAST(count(*) AS BIGINT) AS customers,
       CAST(max(cohortCustomers) AS BIGINT) AS cohortCustomers, count(*) / max(cohortCustomers) AS retention
FROM active JOIN won USING (customerId) JOIN size USING (cohort) GROUP BY 1, 2"""

PRODUCT_RECOMMENDATIONS_SQL = f"""WITH b AS (
  SELECT DISTINCT customerId, productId FROM retail_sales WHERE productCount > 0
), p AS (SELECT productId, count(*) AS buyers FROM b GROUP BY productId),
alike AS (
  SELECT x.productId AS have, y.productId AS productId, count(*) / sqrt(any_value(p.buyers) * any_value(q.buyers)) AS likeness
  FROM b x JOIN b y ON x.customerId = y.customerId AND x.productId <> y.productId
  JOIN p ON p.productId = x.productId JOIN p q ON q.productId = y.productId GROUP BY 1, 2
), scores AS (
  SELECT customerId, alike.productId, sum(likeness) AS score FROM b JOIN alike ON b.productId = have GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customerId ORDER BY {rounded("score", 6)} DESC, productId) AS INTEGER) AS rank
  FROM scores ANTI JOIN b USING (customerId, productId)
)
SELECT customerId, rank, productId, score FROM ranked WHERE rank <= {RECOMMENDED}"""
