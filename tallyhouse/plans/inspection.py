"""Inspect a stored build: row counts, control totals, data dictionary and reconciliation against the sources."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import GRAND_TOTAL, coalesce_zero
from tallyhouse.models.catalog import MODELS, Models, stored_name
from tallyhouse.plans.build import list_built_marts
from tallyhouse.quality.compare import diff_builds, fingerprint
from tallyhouse.quality.suites import ALL_CHECKS
from tallyhouse.session import run_concurrently, create_small_dataframe, union_all
from tallyhouse.storage.warehouse import Warehouse

# The column of each mart whose sum is reconciled between builds and against the accounting records.
CONTROL_COLUMNS = {
    "dim_dates": "day_of_month",
    "dim_customers": "lifetime_revenue",
    "dim_products": "revenue_lifetime",
    "fct_orders": "gross_revenue",
    "fct_order_items": "line_revenue",
    "fct_revenue_daily": "gross_revenue",
    "fct_margin_by_category": "revenue",
    "fct_payments_summary": "captured_amount",
    "fct_customer_cohorts": "cohort_revenue",
    "dim_customers_rfm": "monetary",
    "fct_funnel_daily": "sessions",
    "fct_channel_attribution": "attributed_revenue",
}


def count_table_rows(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Return the current row count of each table in ``table_names``, read from the file footers."""
    return union_all(_summarize_table(warehouse.read, name) for name in table_names)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each stored mart's row count and the sum of its control column."""
    return _aggregate_control_totals(warehouse.read, list_built_marts(warehouse))


def compute_published_totals(warehouse: Warehouse) -> DataFrame:
    """Return the control totals of the published marts, reading them by catalog name as a dashboard would."""
    return _aggregate_control_totals(
        warehouse.spark.table, list_built_marts(warehouse.published())
    )


def build_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored mart column with its type, description, checks, null count and the mart's inputs."""
    entries, profiles = [], []
    for mart in list_built_marts(warehouse):
        schema = warehouse.tables[stored_name(mart)].schema
        for position, field in enumerate(schema):
            check_kinds = [
                check.kind
                for check in ALL_CHECKS
                if (check.table, check.column) == (mart, field.name)
            ]
            column_info = (
                field.dataType.simpleString(),
                field.metadata["comment"],
                ", ".join(check_kinds),
            )
            entries.append(
                (
                    mart,
                    position,
                    field.name,
                    *column_info,
                    ", ".join(MODELS[mart].inputs),
                )
            )
        null_counts = F.array(*(F.count_if(F.isnull(name)) for name in schema.names))
        profiles.append(
            _summarize_table(
                warehouse.read, stored_name(mart), null_counts.alias("nulls")
            )
        )
    metadata_df = create_small_dataframe(
        warehouse.spark,
        entries,
        "table_name string, position int, column_name string, data_type string, description string, "
        "checks string, built_from string",
    )
    counts_df = union_all(profiles).select(
        "*", F.posexplode("nulls").alias("position", "null_rows")
    )
    return counts_df.join(metadata_df, ["table_name", "position"]).select(
        "schema_name", *metadata_df.columns, "row_count", "null_rows"
    )


def verify_marts(models: Models, warehouse: Warehouse) -> DataFrame:
    """Recompute each stored mart directly from the sources and report whether the rows match.

    Immediately after a full build they must match, regardless of row order and partitioning; a mismatch means
    that a model is nondeterministic. Later, a mismatch shows that a mart is stale or has drifted through
    incremental updates. Only row counts and checksums are compared, so no join is needed.
    """
    df_pairs = {
        mart: (warehouse.read(stored_name(mart)), models[mart])
        for mart in list_built_marts(warehouse)
    }

    def compare(mart: str) -> tuple[str, int, int, bool]:
        stored, recomputed = (fingerprint(df).first() for df in df_pairs[mart])
        return mart, stored.row_count, recomputed.row_count, stored == recomputed

    schema = (
        "table_name string, stored_rows bigint, recomputed_rows bigint, is_same boolean"
    )
    return create_small_dataframe(
        warehouse.spark, run_concurrently(warehouse.spark, compare, df_pairs), schema
    )


def get_unpublished_changes(warehouse: Warehouse, mart: str) -> DataFrame:
    """Return the rows that publishing the built ``mart`` would add, remove or change, with old and new values."""
    published = warehouse.published().read(stored_name(mart))
    built = warehouse.read(stored_name(mart))
    key_columns = MODELS[mart].key
    shared_columns = [
        column
        for column in built.columns
        if column in published.columns and column not in key_columns
    ]
    return diff_builds(
        published, built, key_columns, {column: column for column in shared_columns}
    )


def _aggregate_control_totals(
    read_table: Callable[[str], DataFrame], marts: Iterable[str]
) -> DataFrame:
    totals = {
        mart: coalesce_zero(F.sum(CONTROL_COLUMNS[mart]), GRAND_TOTAL).alias(
            "control_total"
        )
        for mart in marts
    }
    return union_all(
        _summarize_table(read_table, stored_name(mart), total)
        for mart, total in totals.items()
    )


def _summarize_table(
    read_table: Callable[[str], DataFrame], qualified_name: str, *agg_exprs: Column
) -> DataFrame:
    schema_name, table_name = qualified_name.split(".")
    labels = (
        F.lit(schema_name).alias("schema_name"),
        F.lit(table_name).alias("table_name"),
    )
    return read_table(qualified_name).agg(
        *labels, F.count("*").alias("row_count"), *agg_exprs
    )
