"""Revenue rollups over the category hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import GRAND_TOTAL, coalesce_zero
from tallyhouse.operators.hierarchy import roll_up
from tallyhouse.storage.scratch import materialize


def revenue_by_subtree(stg_categories: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Return each category's root and depth, with its direct and subtree revenue from completed orders."""
    sales = dim_products.groupBy("category_id").agg(
        F.sum("revenue_lifetime").alias("revenue")
    )
    categories = materialize(
        stg_categories.join(sales, "category_id", "left").select(
            "category_id",
            "parent_category_id",
            coalesce_zero("revenue", GRAND_TOTAL).alias("own_revenue"),
        )
    )
    measures = {
        "subtree_categories": F.lit(1).cast("bigint"),
        "subtree_revenue": F.col("own_revenue"),
    }
    subtrees = roll_up(
        categories.withColumns(measures),
        "category_id",
        "parent_category_id",
        list(measures),
    )
    return categories.join(subtrees, "category_id").select(
        "category_id",
        "root_id",
        "depth",
        "subtree_categories",
        "own_revenue",
        F.col("subtree_revenue").cast(GRAND_TOTAL),
    )
