"""Market basket analysis: products frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.core import join_lines_to_orders
from tallyhouse.operators.cooccurrence import frequent_pairs
from tallyhouse.storage.scratch import materialize


def product_pairs(
    stg_order_items: DataFrame, stg_orders: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` completed orders of any size, with their lift.

    A lift of 1 indicates independence; above 1, the products are bought together more often than expected by chance.
    """
    order_lines = join_lines_to_orders(
        stg_order_items, stg_orders.filter("is_completed").select("order_id")
    )
    basket_items = materialize(
        order_lines.select("order_id", "product_id").distinct().toDF("basket", "item")
    )
    basket_count = basket_items.select("basket").distinct().count()
    pairs = frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    marginal_product = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.withColumn(
        "lift", F.col("pair_orders").cast("double") * basket_count / marginal_product
    )
