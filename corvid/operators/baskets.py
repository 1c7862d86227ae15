"""What customers buy together, and when they come back.

Both start from distinct pairs (order and product, customer and month), so repeated
rows change nothing and an account with a tenth of all rows shrinks before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.operators.matching import best_matches
from corvid.operators.ranking import top_n_per_group

#: Products of an order or customer that one task pairs with the others of the same one.
PAIRED_AT_ONCE = 64


def purchases(sales: DataFrame) -> DataFrame:
    """Each product once per order; returns (negative counts) and missing counts are no purchase."""
    return sales.where("productCount > 0").select("orderId", "productId").distinct()


def product_pairs(bought: DataFrame, holder: str) -> DataFrame:
    """Every two products (``product_a`` before ``product_b``) that an order or customer, the ``holder``, has.

    A holder's products are dealt to as many groups as it has PAIRED_AT_ONCE products, and
    each group meets all of its products in a task of its own: a usual holder has one
    group, a huge one is spread.
    """
    groups = bought.groupBy(holder).agg(F.ceil(F.count("*") / PAIRED_AT_ONCE).cast("int").alias("groups"))
    dealt = bought.join(groups.hint("rebalance"), holder)
    one = dealt.select(holder, F.pmod(F.xxhash64("productId"), "groups").cast("int").alias("group"), F.col("productId").alias("product_a"))
    other = dealt.select(holder, F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), F.col("productId").alias("product_b"))
    return one.join(other, [holder, "group"]).where("product_a < product_b")


def products_bought_together(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold, with their ``lift`` over chance.

    Products in fewer orders can't be in such a pair and are dropped before pairs are formed.
    """
    bought = purchases(sales)
    orders_of = bought.groupBy("productId").agg(F.count("*").alias("orders"))
    frequent = bought.join(orders_of.where(F.col("orders") >= min_orders).select("productId"), "productId")
    together = product_pairs(frequent, "orderId").groupBy("product_a", "product_b").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    n = bought.agg(F.count_distinct("orderId")).scalar()
    return (
        together.join(orders_of.select(F.col("productId").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(orders_of.select(F.col("productId").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select(
            "product_a", "product_b", "orders", "orders_a", "orders_b",
            (F.col("orders").cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def customer_retention(sales: DataFrame) -> DataFrame:
    """Of the customers whose first order fell in a month (``cohort``), how many ordered again in each later month.

    Every row counts as an order.  Months in which none of a cohort ordered have no row.
    """
    active = sales.select("customerId", F.trunc("orderDate", "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customerId"))
    after = F.months_between("month", "cohort").cast("int")
    counts = active.withColumn("cohort", cohort).groupBy("cohort", after.alias("monthsAfter")).agg(F.count("*").alias("customers"))
    won = F.max(F.when(F.col("monthsAfter") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohortCustomers", won).select(
        "cohort", "monthsAfter", "customers", "cohortCustomers", (F.col("customers") / F.col("cohortCustomers")).alias("retention")
    )


def product_recommendations(sales: DataFrame, k: int = 5) -> DataFrame:
    """Each customer's ``k`` best products not bought yet, by the likeness to the products bought.

    Two products are alike if the same customers bought both, relative to the buyers of each.
    Scores equal to 6 places go by the product's id.
    """
    bought = sales.where("productCount > 0").select("customerId", "productId").distinct()
    buyers = bought.groupBy("productId").agg(F.count("*").cast("double").alias("buyers"))
    both = product_pairs(bought, "customerId").groupBy("product_a", "product_b").agg(F.count("*").alias("both"))
    alike = (
        both.join(buyers.select(F.col("productId").alias("product_a"), F.col("buyers").alias("buyers_a")), "product_a")
        .join(buyers.select(F.col("productId").alias("product_b"), F.col("buyers").alias("buyers_b")), "product_b")
        .withColumn("weight", F.col("both") / F.sqrt(F.col("buyers_a") * F.col("buyers_b")))
    )
    likeness = alike.select(F.col("product_a").alias("key"), F.col("product_b").alias("match"), "weight").unionByName(
        alike.select(F.col("product_b").alias("key"), F.col("product_a").alias("match"), "weight")
    )
    own = buyers.select(F.col("productId").alias("key"), F.col("productId").alias("match"), F.lit(float("-inf")).alias("weight"))
    scores = best_matches(
        bought.select(F.col("customerId").alias("id"), F.col("productId").alias("key"), F.lit(1.0).alias("weight")), likeness.unionByName(own),
        bought.agg(F.count("*")).scalar(), buyers.agg(F.count("*") * F.count("*")).scalar(), k,
    ).select(F.col("id").alias("customerId"), F.col("match").alias("productId"), "score")
    best = top_n_per_group(scores, ["customerId"], [F.desc(F.round("score", 6)), F.asc("productId")], k, rank_col="rank")
    return best.select("customerId", "rank", "productId", "score")
