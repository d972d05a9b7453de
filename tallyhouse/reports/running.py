"""Run reports with their inputs limited to the required lookback window."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.models.catalog import Models
from tallyhouse.reports import finance, marketing, merchandising

# Reports whose lookback window is set by their ``days`` parameter, or is one day if they have none.
RECENT_REPORTS = (
    finance.revenue_yesterday,
    finance.revenue_trend,
    finance.recent_margin_by_category,
    marketing.funnel_waterfall,
    marketing.recent_attribution,
    merchandising.top_products,
)


def run_report(
    models: Models, report: Callable[..., DataFrame], **options: object
) -> DataFrame:
    """Call ``models.apply(report, **options)``, skipping data before the report's lookback window if it has one."""
    if report in RECENT_REPORTS:
        days_param = inspect.signature(report).parameters.get("days")
        models = models.since(
            models.settings.days_ago(
                options.get("days", days_param.default if days_param else 1)
            )
        )
    return models.apply(report, **options)
