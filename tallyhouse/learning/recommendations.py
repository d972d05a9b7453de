"""Product recommendations based on category affinity and popularity.

Buyers tend to purchase from a few categories. The next purchase is modelled as a category drawn from the customer's
category distribution, smoothed towards the global one, then a product drawn by popularity within that category:

    score = (customer's products in the category + prior * category's global share) * product's share of the category

Product ranking within a category is the same for all customers, and across categories that a customer never bought
from it reduces to global popularity. The exact top-k therefore lies near the top of a few ranked lists, so no
customer has to be scored against the whole catalogue.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_row_index
from tallyhouse.settings import Settings
from tallyhouse.storage.scratch import materialize

# Weight of the global category prior, as an equivalent number of products purchased by the customer.
PRIOR_PRODUCTS = 2.0

# Long rank ranges are split into chunks of this size so that they can be distributed across tasks.
RANKS_PER_ROW = 1_000


def next_best_products(
    fct_order_items: DataFrame,
    stg_products: DataFrame,
    settings: Settings,
    slots: int = 10,
    holdout_days: int = 90,
) -> DataFrame:
    """Return the top ``slots`` recommendations per buyer, excluding products they have already purchased.

    Purchases in the last ``holdout_days`` are held out for evaluation; pass 0 to use them all.
    """
    train_df = fct_order_items.filter(
        F.col("is_completed") & (F.col("order_date") < settings.days_ago(holdout_days))
    )
    interactions = materialize(train_df.select("customer_id", "product_id").distinct())
    buyer_counts = interactions.groupBy("product_id").agg(F.count("*").alias("buyers"))
    products = materialize(
        buyer_counts.join(
            stg_products.select("product_id", "category_id"), "product_id"
        )
    )
    purchases = lookup(
        interactions, products.drop("buyers"), ["product_id"], spread_by=["customer_id"]
    )
    candidates = (
        _generate_candidates(purchases, products, slots)
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    # Spark also applies the rank limit before the shuffle, so no task receives a customer's full candidate list.
    return (
        candidates.join(interactions, ["customer_id", "product_id"], "left_anti")
        .select(
            "customer_id", F.row_number().over(rank_window).alias("slot"), "product_id"
        )
        .filter(F.col("slot") <= slots)
    )


def _generate_candidates(
    purchases: DataFrame, products: DataFrame, slots: int
) -> DataFrame:
    """Score enough top products per customer and ranking scope to include ``slots`` they have not purchased."""
    scoped_products = products.select("product_id", "buyers", _ranking_scopes())
    ranked = materialize(
        with_row_index(scoped_products, ["shelf", F.desc("buyers"), "product_id"])
    )
    scope_stats = ranked.groupBy("shelf").agg(
        F.min("position").alias("top"),
        F.max("position").alias("bottom"),
        F.sum("buyers").alias("shelf_buyers"),
    )
    (total_interactions,) = products.agg(F.sum("buyers")).first()

    scoped_purchases = purchases.select("customer_id", _ranking_scopes())
    purchase_counts = scoped_purchases.groupBy("customer_id", "shelf").agg(
        F.count("*").alias("owned")
    )
    affinity = F.when(F.isnull("shelf.category_id"), 0.0).otherwise(
        F.col("owned") / F.col("shelf_buyers")
    )
    last_position = F.least(F.col("top") + F.col("owned") + slots - 1, "bottom")
    rank_ranges = materialize(
        lookup(
            purchase_counts,
            scope_stats,
            ["shelf"],
            spread_by=["customer_id"],
            skew_like=scoped_purchases,
        )
        .withColumns(
            {
                "weight": affinity + PRIOR_PRODUCTS / (total_interactions or 1),
                "last": last_position,
            }
        )
        .withColumn("first", F.explode(F.sequence("top", "last", F.lit(RANKS_PER_ROW))))
        .select("customer_id", "weight", "first", "last")
    )
    positions = F.sequence("first", F.least(F.col("first") + RANKS_PER_ROW - 1, "last"))
    candidate_positions = rank_ranges.select(
        "customer_id", "weight", F.explode(positions).alias("position")
    )
    candidates = lookup(
        candidate_positions,
        ranked.drop("shelf"),
        ["position"],
        spread_by=["customer_id"],
    )
    return candidates.select(
        "customer_id", "product_id", (F.col("weight") * F.col("buyers")).alias("score")
    )


def _ranking_scopes() -> Column:
    """Explode each row into two ranking scopes: its category and the global scope, marked by a null category."""
    return F.explode(
        F.array(F.struct("category_id"), F.struct(F.lit(None).alias("category_id")))
    ).alias("shelf")
