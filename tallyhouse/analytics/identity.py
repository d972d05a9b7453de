"""Identity resolution: group customer accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import GRAND_TOTAL, coalesce_zero, total
from tallyhouse.functions.text import folded
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.session import union_all
from tallyhouse.storage.scratch import materialize

# Two accounts match if all columns of any one of these keys are equal and non-empty.
MATCH_KEYS = (("email",), ("first_name", "last_name", "city"))


def identity_groups(raw_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Map each account to a person id (the lowest linked account id), with that person's account count and revenue.

    Matching is transitive: if A shares an email with B and a name and city with C, all three form one group.
    """
    edges = union_all(
        _build_match_edges(raw_customers, columns) for columns in MATCH_KEYS
    )
    person_ids = connected_components(edges).toDF("customer_id", "person_id")
    completed_orders = stg_orders.filter("is_completed")
    spend = completed_orders.groupBy("customer_id").agg(
        total("gross_amount", GRAND_TOTAL).alias("spend")
    )
    accounts = materialize(
        raw_customers.join(person_ids, "customer_id", "left")
        .join(spend, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("person_id", "customer_id").alias("person_id"),
            "spend",
        )
    )
    totals = accounts.groupBy("person_id").agg(
        F.count("*").alias("accounts"),
        coalesce_zero(F.sum("spend"), GRAND_TOTAL).alias("person_revenue"),
    )
    return lookup(
        accounts.drop("spend"), totals, ["person_id"], spread_by=["customer_id"]
    )


def _build_match_edges(customers: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Link each account to the lowest matching id, connecting n accounts with n - 1 edges instead of all pairs."""
    keys_df = customers.select(
        "customer_id",
        *(F.nullif(folded(column), F.lit("")).alias(column) for column in columns)
    )
    keys_df = keys_df.dropna()
    key_groups = keys_df.groupBy(*columns).agg(
        F.min("customer_id").alias("lowest"), F.count("*").alias("accounts")
    )
    matched_df = lookup(
        keys_df, key_groups.filter("accounts > 1"), columns, spread_by=["customer_id"]
    )
    return matched_df.select("customer_id", "lowest")
