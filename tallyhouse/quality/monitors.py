"""Non-blocking data quality monitors for source tables and marts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import GRAND_TOTAL, coalesce_zero, ratio
from tallyhouse.functions.times import (
    HOUR,
    timestamp_ntz_lit,
    micros_between,
    month_start,
)
from tallyhouse.models.staging import EVENT_DEDUP_KEY
from tallyhouse.operators.hierarchy import trace_roots
from tallyhouse.operators.intervals import fill_missing_days
from tallyhouse.operators.joins import lookup
from tallyhouse.quality.checks import Relationship, TableProvider
from tallyhouse.quality.counting import group_checks_by_key, count_rows_per_key
from tallyhouse.quality.suites import SOURCE_CHECKS
from tallyhouse.session import create_small_dataframe, union_all
from tallyhouse.settings import Settings
from tallyhouse.sources.schemas import INGESTED_AT, RAW_TABLES, RELOAD_ID

CATEGORY_PARENT = Relationship(
    "raw_categories", "parent_id", "raw_categories", "category_id"
)

# Source foreign keys that the quality gate skips because the marts tolerate their orphan rows.
UNGATED_LINKS = (
    CATEGORY_PARENT,
    Relationship("raw_products", "category_id", "raw_categories"),
    Relationship("raw_web_sessions", "customer_id", "raw_customers"),
    Relationship("raw_web_events", "product_id", "raw_products"),
    Relationship("raw_web_events", "order_id", "raw_orders"),
)

# Event-time columns per source; the first non-null value is used.
BUSINESS_TIMES = {
    "raw_orders": ("order_ts",),
    "raw_payments": ("paid_at",),
    "raw_shipments": ("delivered_at", "shipped_at"),
    "raw_web_sessions": ("started_at",),
    "raw_web_events": ("event_ts",),
}

# Maps each source to its downstream model and the count column to sum. None means count the model's rows.
ROW_DESTINATIONS = {
    "raw_customers": ("dim_customers", None),
    "raw_categories": ("stg_categories", None),
    "raw_products": ("dim_products", None),
    "raw_orders": ("fct_orders", None),
    "raw_order_items": ("fct_order_items", None),
    "raw_payments": ("fct_payments_summary", "attempt_count"),
    "raw_shipments": ("stg_shipments", None),
    "raw_web_sessions": ("fct_funnel_daily", "sessions"),
    "raw_web_events": ("int_session_funnel", "event_count"),
}


class RestampedSource(ValueError):
    """Raised when a monitor needs original ingestion timestamps that a full reload has overwritten."""


def freshness(tables: TableProvider, settings: Settings) -> DataFrame:
    """Return each source's row count, latest row age and pass/warn/error status. An empty source is an error."""
    metrics = (F.count("*").alias("row_count"), F.max(INGESTED_AT).alias("newest"))
    source_stats = union_all(
        tables[table.name].agg(F.lit(table.name).alias("table_name"), *metrics)
        for table in RAW_TABLES
    )
    age = micros_between("newest", timestamp_ntz_lit(settings.run_time))
    status = (
        F.when(age <= settings.stale_warn_hours * HOUR, "pass")
        .when(age <= settings.stale_error_hours * HOUR, "warn")
        .otherwise("error")
    )
    return source_stats.select(
        "table_name",
        "row_count",
        F.col("newest").alias("last_loaded_at"),
        (age / HOUR).alias("age_hours"),
        status.alias("status"),
    )


def load_volumes(
    tables: TableProvider, settings: Settings, loads: int = 28, factor: float = 1.5
) -> DataFrame:
    """Compare each source's daily ingested row count with the median of its previous ``loads`` loads.

    Freshness covers only the latest load; this detects missing, partial or duplicated loads across all history.
    A load is 'low' or 'high' when it is off by ``factor``, and by more than both two rows and three times the
    median absolute deviation. A day without rows is 'quiet' within the source's median load interval, then
    'missing' until ingestion resumes. A 'first' load has no baseline. A source with no loads is 'missing' today.
    """
    ingestion_dates = union_all(
        _read_with_original_ingestion_times(tables, table.name).select(
            F.lit(table.name).alias("name"), F.to_date(INGESTED_AT), F.lit(1)
        )
        for table in RAW_TABLES
    )
    placeholder_rows = [(table.name, settings.as_of, 0) for table in RAW_TABLES]
    sizes = create_small_dataframe(
        ingestion_dates.sparkSession,
        placeholder_rows,
        "table_name string, load_date date, size int",
    ).union(ingestion_dates)
    date_window = Window.partitionBy("table_name").orderBy("load_date")
    trailing_window = date_window.rowsBetween(1 - loads, 0)
    history_columns = [
        F.collect_list(name).over(trailing_window).alias(f"{name}s")
        for name in ("size", "pause")
    ]
    daily_loads = (
        sizes.groupBy("table_name", "load_date")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "pause", F.datediff("load_date", F.lag("load_date").over(date_window))
        )
        .withColumn("load", F.struct("load_date", "size", *history_columns))
    )
    actual_rows = F.col("rows_landed")
    baseline_rows = F.col("usual_rows")
    is_due = F.datediff("load_date", "before.load_date") >= _array_median(
        F.col("before.pauses")
    )
    median_abs_deviation = _array_median(
        F.transform("before.sizes", lambda size: F.abs(size - baseline_rows))
    )
    status = (
        F.when(actual_rows == 0, F.when(~is_due, "quiet").otherwise("missing"))
        .when(F.isnull(baseline_rows), "first")
        .when(
            F.abs(actual_rows - baseline_rows)
            <= F.greatest(3 * median_abs_deviation, F.lit(2)),
            "normal",
        )
        .when(actual_rows * factor <= baseline_rows, "low")
        .when(actual_rows >= baseline_rows * factor, "high")
        .otherwise("normal")
    )
    return (
        fill_missing_days(
            daily_loads, "table_name", "load_date", "load", through=settings.as_of
        )
        .withColumn(
            "before",
            F.lag(F.last("load", ignorenulls=True).over(date_window)).over(date_window),
        )
        .withColumns(
            {
                "rows_landed": F.zeroifnull("load.size"),
                "usual_rows": _array_median(F.col("before.sizes")),
            }
        )
        .select(
            "table_name",
            "load_date",
            actual_rows,
            baseline_rows,
            status.alias("status"),
        )
    )


def _array_median(values: Column) -> Column:
    """Return the median of an array, using the upper middle value for even lengths."""
    return F.get(F.sort_array(values), (F.size(values) / 2).cast("int"))


def _read_with_original_ingestion_times(tables: TableProvider, name: str) -> DataFrame:
    if RELOAD_ID in tables[name].schema[INGESTED_AT].metadata:
        raise RestampedSource(
            f"A full reload has restamped {name}; run this over source files that keep their stamps."
        )
    return tables[name]


def arrival_lags(tables: TableProvider) -> DataFrame:
    """Return row counts and their cumulative share by source and ingestion lag in days.

    Shows how long late-arriving data changes daily metrics, and so when a month can be closed. Excludes undated rows.
    """
    lags = union_all(
        _read_with_original_ingestion_times(tables, name).select(
            F.lit(name).alias("table_name"),
            F.datediff(INGESTED_AT, F.coalesce(*event_time_columns)).alias("lag_days"),
        )
        for name, event_time_columns in BUSINESS_TIMES.items()
    )
    source_window = Window.partitionBy("table_name")
    cumulative_rows, total_rows = (
        F.sum("row_count").over(window)
        for window in (source_window.orderBy("lag_days"), source_window)
    )
    return (
        lags.dropna()
        .groupBy("table_name", "lag_days")
        .agg(F.count("*").alias("row_count"))
        .withColumn("share_landed", ratio(cumulative_rows, total_rows))
    )


def link_health(tables: TableProvider) -> DataFrame:
    """Count referencing rows, orphan rows and missing parent keys for each source foreign key.

    Many orphans with few missing keys suggest deleted parents; about one orphan per key suggests a partial load.
    """
    gated_relationships = [
        check for check in SOURCE_CHECKS if isinstance(check, Relationship)
    ]

    def build_metrics(relationship: Relationship) -> Column:
        return F.struct(
            F.lit(relationship.table).alias("table_name"),
            F.lit(relationship.column).alias("column_name"),
            F.lit(relationship.parent).alias("parent_table"),
            F.lit(relationship in gated_relationships).alias("is_gated"),
            F.zeroifnull(F.sum(relationship.table)).alias("linked_rows"),
            relationship.failures().alias("orphan_rows"),
            F.count_if(
                (F.col(relationship.table) > 0) & (F.col(relationship.parent_side) == 0)
            ).alias("missing_keys"),
        )

    metrics = union_all(
        count_rows_per_key(relationships, tables)
        .agg(F.array(*map(build_metrics, relationships)).alias("links"))
        .select(F.inline("links"))
        for relationships in group_checks_by_key(
            [*gated_relationships, *UNGATED_LINKS]
        ).values()
    )
    return metrics.withColumn("orphan_share", ratio("orphan_rows", "linked_rows"))


def category_links(raw_categories: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Return categories that reach no root due to a missing parent or a cycle, with their direct product counts."""
    orphans = CATEGORY_PARENT.failing_rows({"raw_categories": raw_categories})
    orphan_roots = orphans.select(
        F.col("category_id").alias("root_id"), F.lit(True).alias("is_lost")
    )
    category_roots = trace_roots(raw_categories, "category_id", "parent_id")
    flagged_categories = lookup(
        category_roots, orphan_roots, ["root_id"], "left", spread_by=["category_id"]
    )
    finding = (
        F.when(F.col("root_id") == F.col("category_id"), "unknown_parent")
        .when(F.col("in_loop"), "in_loop")
        .otherwise("broken_ancestor")
    )
    return (
        raw_categories.join(
            flagged_categories.filter("is_lost or root_id is null"), "category_id"
        )
        .join(raw_products.groupBy("category_id").count(), "category_id", "left")
        .select(
            "category_id",
            "parent_id",
            finding.alias("finding"),
            F.zeroifnull("count").alias("products"),
        )
    )


def row_counts(tables: TableProvider) -> DataFrame:
    """Reconcile each source's row count against its downstream model and a minimum expected count.

    Only items of unknown orders and events of unknown sessions should be dropped. Any other loss indicates a stale
    mart or an incorrect join, and a negative loss indicates join fan-out. ``is_short`` is true if a source is
    empty, or if there are fewer order items than orders.
    """

    def aggregate_count(
        source: str, metric: str, table: str, count_expr: Column
    ) -> DataFrame:
        return tables[table].agg(
            F.lit(source), F.lit(ROW_DESTINATIONS[source][0]), F.lit(metric), count_expr
        )

    count_dfs = [
        aggregate_count("raw_order_items", "least_rows", "raw_orders", F.count("*"))
    ]
    for source, (model, count_column) in ROW_DESTINATIONS.items():
        count_dfs.append(aggregate_count(source, "source_rows", source, F.count("*")))
        count_dfs.append(
            aggregate_count(
                source,
                "model_rows",
                model,
                F.zeroifnull(F.sum(count_column)) if count_column else F.count("*"),
            )
        )
    return (
        union_all(
            df.toDF("table_name", "model_name", "kind", "count") for df in count_dfs
        )
        .groupBy("table_name", "model_name")
        .pivot("kind", ["source_rows", "model_rows", "least_rows"])
        .sum("count")
        .withColumn("least_rows", F.greatest("least_rows", F.lit(1)))
        .selectExpr(
            "*",
            "source_rows - model_rows as rows_lost",
            "source_rows < least_rows as is_short",
        )
    )


def revenue_agreement(
    fct_orders: DataFrame,
    fct_revenue_daily: DataFrame,
    fct_channel_attribution: DataFrame,
    fct_customer_cohorts: DataFrame,
) -> DataFrame:
    """Reconcile monthly completed revenue across the order fact table and its three downstream marts.

    Finance and marketing must report the same total. The marts diverge when one is rebuilt without the others.
    """
    order_month = F.add_months("cohort_month", "months_since_first_order")
    revenue_views = {
        "by_order": fct_orders.filter("is_completed").select(
            month_start("order_date"), "gross_revenue"
        ),
        "by_day": fct_revenue_daily.select(month_start("order_date"), "gross_revenue"),
        "by_campaign": fct_channel_attribution.select(
            month_start("order_date"), "attributed_revenue"
        ),
        "by_cohort": fct_customer_cohorts.select(order_month, "cohort_revenue"),
    }
    tagged_dfs = (
        df.toDF("month_start", "amount").withColumn("view", F.lit(view))
        for view, df in revenue_views.items()
    )
    return (
        union_all(tagged_dfs)
        .groupBy("month_start")
        .pivot("view", list(revenue_views))
        .sum("amount")
        .withColumns({view: coalesce_zero(view, GRAND_TOTAL) for view in revenue_views})
        .withColumn("agree", F.least(*revenue_views) == F.greatest(*revenue_views))
    )


def duplicate_records(
    stg_customers: DataFrame,
    stg_payments: DataFrame,
    stg_shipments: DataFrame,
    stg_web_events: DataFrame,
) -> DataFrame:
    """Find customers, captured payments, shipments and web events duplicated under different IDs."""
    captured_payments = stg_payments.filter("is_captured")
    tracked_shipments = stg_shipments.filter(F.isnotnull("tracking_no"))
    return union_all(
        [
            _copies("raw_customers", stg_customers, "customer_id", "email"),
            _copies(
                "raw_payments",
                captured_payments,
                "payment_id",
                "order_id",
                "payment_method",
                "amount",
                "paid_at",
            ),
            _copies(
                "raw_shipments",
                tracked_shipments,
                "shipment_id",
                "order_id",
                "tracking_no",
            ),
            _copies("raw_web_events", stg_web_events, "event_id", *EVENT_DEDUP_KEY),
        ]
    )


def _copies(
    source: str, df: DataFrame, id_column: str, *dedup_keys: Column | str
) -> DataFrame:
    return (
        df.groupBy(*dedup_keys)
        .agg(
            F.min(id_column).alias("first_id"),
            F.max(id_column).alias("last_id"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .select(F.lit(source).alias("table_name"), "first_id", "last_id", "copies")
    )
