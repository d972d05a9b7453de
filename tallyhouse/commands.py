"""CLI command handlers. Each returns an exit code, or None on success."""

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.analytics import (
    attribution,
    baskets,
    categories,
    estimates,
    funnels,
    identity,
)
from tallyhouse.history import point_in_time, segments
from tallyhouse.history.snapshots import CUSTOMER_HISTORY, PRODUCT_HISTORY
from tallyhouse.learning import churn, clusters, forecast, intent, recommendations
from tallyhouse.models.catalog import MARTS, Models
from tallyhouse.models.marketing import rfm_scores
from tallyhouse.plans import build as builds
from tallyhouse.plans import inspection
from tallyhouse.plans.checked import build_checked, rebuild_checked
from tallyhouse.plans.daily import run_daily
from tallyhouse.plans.incremental import ORDER_FACT, ORDER_LINE_FACT, append_delivery
from tallyhouse.quality import gate as gates
from tallyhouse.quality import monitors
from tallyhouse.quality.counting import FailureCounts, count_failures
from tallyhouse.quality.quarantine import quarantine_index, split_sources
from tallyhouse.quality.suites import ALL_CHECKS, SUITES, select_checks
from tallyhouse.reports import finance, marketing, merchandising, operations
from tallyhouse.reports.running import run_report
from tallyhouse.settings import Settings
from tallyhouse.sources import landing, schemas
from tallyhouse.sources.formats import get_table_path
from tallyhouse.sources.merging import MergedTable
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.views import (
    register_session_views,
    register_views,
    get_session_view_name,
)
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming import clickstream, sales
from tallyhouse.streaming.runner import read_file_stream

EXIT_CHECKS_FAILED = 3
MAX_DISPLAY_ROWS = 200

REPORTS = {
    report.__name__: report
    for report in (
        finance.revenue_yesterday,
        finance.revenue_trend,
        finance.recent_margin_by_category,
        finance.capture_rate_by_method,
        finance.revenue_in_usd,
        finance.monthly_books,
        finance.unreconciled_payments,
        rfm_scores,
        marketing.rfm_summary,
        marketing.top_of_segment,
        marketing.lifetime_value_by_channel,
        marketing.channel_payback,
        marketing.acquisition_cost,
        marketing.retention_rates,
        marketing.cohort_heatmap,
        marketing.funnel_waterfall,
        marketing.recent_attribution,
        merchandising.top_products,
        merchandising.refund_rates,
        merchandising.dead_inventory,
        merchandising.childless_categories,
        operations.fulfilment_times,
        operations.overdue_orders,
        monitors.load_volumes,
        monitors.arrival_lags,
        monitors.link_health,
        monitors.category_links,
        monitors.row_counts,
        monitors.revenue_agreement,
        monitors.duplicate_records,
        point_in_time.prices_at_order_time,
        point_in_time.profiles_at_order_time,
        point_in_time.past_catalog,
        point_in_time.unrecorded_product_changes,
        segments.segments_as_known,
        segments.segment_transitions,
        attribution.linear_attribution,
        attribution.markov_attribution,
        baskets.product_pairs,
        categories.revenue_by_subtree,
        funnels.ordered_funnel,
        funnels.cart_abandonment,
        identity.identity_groups,
        estimates.trailing_active_customers,
        estimates.rfm_cutoffs,
        estimates.transit_percentiles,
        churn.churn_backtest,
        intent.purchase_backtest,
        clusters.rfm_clusters,
        recommendations.next_best_products,
        forecast.revenue_backtest,
    )
}

# Maps each stream name to its job and input tables.
STREAMS = {
    "events": (clickstream.land_events, [schemas.WEB_EVENTS]),
    "sessions": (clickstream.track_sessions, [schemas.WEB_EVENTS]),
    "activity": (clickstream.track_activity, [schemas.WEB_EVENTS]),
    "revenue": (sales.track_revenue, [schemas.ORDERS]),
    "captures": (sales.confirm_captures, [schemas.ORDERS, schemas.PAYMENTS]),
    "products": (sales.track_products, [schemas.PRODUCT_EXTRACTS]),
}

MERGED_TABLES = (clickstream.SESSION_PROGRESS, sales.CURRENT_PRODUCTS)

HISTORY_SOURCES = {
    CUSTOMER_HISTORY: schemas.CUSTOMER_EXTRACTS,
    PRODUCT_HISTORY: schemas.PRODUCT_EXTRACTS,
}


@dataclass(frozen=True)
class Run:
    """The parsed options, warehouse and settings passed to each command."""

    options: argparse.Namespace
    warehouse: Warehouse
    settings: Settings

    def models(self) -> Models:
        """Return models backed by ``--source`` if set, otherwise by the warehouse's landed tables."""
        if self.options.source:
            return Models.over(
                self.warehouse.spark,
                self.options.source,
                self.settings,
                self.options.source_format,
            )
        return Models.landed_in(self.warehouse, self.settings)

    def marts(self) -> Warehouse:
        """The marts that questions are answered from: the published ones or, with ``--unpublished``, the built."""
        return (
            self.warehouse if self.options.unpublished else self.warehouse.published()
        )


def daily(run: Run) -> int:
    """Ingest a batch, update the SCD2 tables, build the marts, and publish them if all checks pass."""
    source = run.options.source
    file_format = run.options.source_format
    return _report_check_results(
        run_daily(
            source,
            run.warehouse,
            run.settings,
            file_format,
            quarantine=run.options.quarantine,
        )
    )


def quarantine(run: Run) -> None:
    """Split source rows into the 'kept' and 'quarantine' schemas and show quarantined row counts."""
    split_sources(run.models(), run.warehouse)
    _show(
        quarantine_index(run.warehouse)
        .groupBy("table_name", "reason")
        .count()
        .orderBy("table_name", "reason")
    )


def land(run: Run) -> None:
    """Atomically overwrite the nine raw tables with a batch."""
    loads = landing.land_sources(
        run.options.source,
        run.warehouse,
        run.settings.run_time,
        run.options.source_format,
    )
    _show(landing.load_report(run.warehouse.spark, loads, run.settings.run_time))


def append(run: Run) -> None:
    """Upsert a batch into a raw table, allowing new columns, and update the order and order-line facts."""
    table = schemas.INPUTS[run.options.table]
    path = run.options.path
    batch_df = landing.read_delivery(
        run.warehouse.spark, table, path, run.options.source_format, may_drift=True
    )
    result = append_delivery(run.warehouse, table, path, batch_df, run.settings)
    print(f"{result.inserted} rows inserted, {result.replaced} replaced")


def seed(run: Run) -> int:
    """Overwrite the exchange rates from a CSV file."""
    return _report_check_results(
        landing.load_currency_rates(run.options.file, run.warehouse)
    )


def merge(run: Run) -> None:
    """Apply pending customer extracts to the merged customer table."""
    customers = MergedTable(run.warehouse, schemas.CUSTOMERS)
    customers.catch_up(run.models()[schemas.CUSTOMER_EXTRACTS.name])
    print(*customers.merge_log(), sep="\n")


def snapshot(run: Run) -> None:
    """Update the customer and product SCD2 tables."""
    models = run.models()
    for history, archive in HISTORY_SOURCES.items():
        if run.options.backfill:
            history.backfill(run.warehouse, models[archive.name])
        else:
            history.take(
                run.warehouse, models[history.source.name], run.settings.run_time
            )


def build(run: Run) -> int | None:
    """Build marts without publishing them."""
    if run.options.checked and run.options.start:
        return _exit_code_for_rows(
            rebuild_checked(run.models(), run.warehouse, run.options.start),
            failing="status != 'passed'",
        )
    if run.options.checked:
        return _exit_code_for_rows(
            build_checked(run.models(), run.warehouse), failing="status != 'passed'"
        )
    if run.options.start:
        print(
            "Rebuilt:",
            *builds.rebuild_downstream(run.models(), run.warehouse, run.options.start),
        )
    else:
        builds.rebuild_marts(run.models(), run.warehouse, run.options.only or MARTS)
        _show(inspection.compute_control_totals(run.warehouse))
    return None


def update(run: Run) -> None:
    """Incrementally update the order and order-line facts with rows ingested since their high-water marks."""
    for fact in (ORDER_FACT, ORDER_LINE_FACT):
        fact.update(run.models(), run.warehouse, run.options.landed_before)


def check(run: Run) -> int:
    """Run data quality checks without publishing, using stored marts where available."""
    checks = (
        select_checks(run.options.only)
        if run.options.only
        else SUITES.get(run.options.suite, ALL_CHECKS)
    )
    models = run.models().with_marts_of(
        run.warehouse, builds.list_built_marts(run.warehouse)
    )
    if run.options.store_failures:
        gates.store_failures(checks, models, run.warehouse)
    return _report_check_results(count_failures(checks, models))


def gate(run: Run) -> int:
    """Run every check on the built marts, and publish them if all pass."""
    models = run.models()
    models.group_events_once()
    return _report_check_results(gates.run_gate(models, run.warehouse))


def freshness(run: Run) -> int:
    """Report the age of the latest row in each source."""
    return _exit_code_for_rows(
        materialize(run.models().apply(monitors.freshness)), failing="status = 'error'"
    )


def verify(run: Run) -> int:
    """Recompute the stored marts from the sources, and report those that differ."""
    return _exit_code_for_rows(
        inspection.verify_marts(run.models(), run.warehouse), failing="not is_same"
    )


def compare(run: Run) -> None:
    """List the rows that differ between a mart's latest build and its published version."""
    _write_or_show(
        inspection.get_unpublished_changes(run.warehouse, run.options.mart), run
    )


def docs(run: Run) -> None:
    """Generate a data dictionary for the published marts: column descriptions, checks, nulls and inputs."""
    _write_or_show(
        inspection.build_data_dictionary(run.marts()).orderBy("table_name", "position"),
        run,
    )


def report(run: Run) -> None:
    """Run a report, analysis or ML model on the published marts, or directly on source data with --source."""
    models = (
        run.models() if run.options.source else run.models().with_marts_of(run.marts())
    )
    models.use_stored(run.warehouse, (history.name for history in HISTORY_SOURCES))
    _write_or_show(
        run_report(models, REPORTS[run.options.name], **run.options.parameters), run
    )


def sql(run: Run) -> None:
    """Run a statement on the published marts, as schema.table; with --unpublished, on any table by its bare name."""
    warehouse = run.marts()
    statement = run.options.statement
    register = register_session_views if run.options.unpublished else register_views
    referenced_tables = [
        name
        for name in warehouse.tables
        if get_session_view_name(name) in statement.lower()
    ]
    register(warehouse, referenced_tables)
    for table in MERGED_TABLES:
        if table.name in referenced_tables:
            table.read(warehouse).createOrReplaceTempView(
                get_session_view_name(table.name)
            )
    _write_or_show(warehouse.spark.sql(statement), run)


def views(run: Run) -> None:
    """Register views for the published marts in a new or restored catalog. Publishing does this automatically."""
    published = run.warehouse.published()
    register_views(published, published.tables)


def stream(run: Run) -> None:
    """Run a streaming job on files arriving in the source table directories."""
    job, tables = STREAMS[run.options.name]
    source_dir = run.options.source
    file_format = run.options.source_format
    input_streams = [
        read_file_stream(
            run.warehouse.spark,
            table,
            get_table_path(source_dir, table.name, file_format),
            file_format,
        )
        for table in tables
    ]
    job(*input_streams, run.warehouse, every=run.options.every)


def superseded(run: Run) -> None:
    """List directories and manifests that no current or published table references, for cleanup."""
    print(
        *run.warehouse.superseded_folders(),
        *run.warehouse.superseded_manifests(),
        sep="\n",
    )


def _report_check_results(results: FailureCounts) -> int:
    failed = {check.name: failures for check, failures in results.items() if failures}
    for name, failures in failed.items():
        print(f"FAILED {name}: {failures}")
    print(f"{len(results) - len(failed)} of {len(results)} checks passed")
    return EXIT_CHECKS_FAILED if failed else 0


def _exit_code_for_rows(df: DataFrame, failing: str) -> int:
    _show(df)
    return 0 if df.filter(failing).isEmpty() else EXIT_CHECKS_FAILED


def _write_or_show(df: DataFrame, run: Run) -> None:
    if run.options.output:
        df.write.format(run.options.storage_format).save(run.options.output)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=80)
