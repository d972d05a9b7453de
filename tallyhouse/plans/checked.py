"""Build models in dependency order, skipping those downstream of failed data quality checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.models.catalog import (
    MARTS,
    MODELS,
    Models,
    topological_layers,
    get_inputs,
    stored_name,
)
from tallyhouse.plans.build import list_built_marts, dependents_of, stage_mart
from tallyhouse.quality.checks import Check, Relationship
from tallyhouse.quality.counting import FailureCounts, count_failures
from tallyhouse.quality.suites import ALL_CHECKS
from tallyhouse.session import run_concurrently, create_small_dataframe
from tallyhouse.sources.schemas import CURRENCY_RATES, RAW_TABLES
from tallyhouse.storage.warehouse import Warehouse

OUTCOME_SCHEMA = (
    "build_order int, schema_name string, model_name string, status string, checks_run bigint, "
    "checks_failed bigint, failures bigint, failed_checks string, blocked_by string"
)


@dataclass(frozen=True)
class BuildOutcome:
    """The outcome for a source or model: its check ``results``, or the upstream failures that blocked it."""

    name: str
    results: FailureCounts
    blocked_by: set[str]

    @property
    def failed_checks(self) -> list[str]:
        """The names of the checks with at least one failure."""
        return [check.name for check, failures in self.results.items() if failures]

    @property
    def status(self) -> str:
        """The build status: 'passed', 'failed' or 'skipped'."""
        if self.blocked_by:
            return "skipped"
        return "failed" if self.failed_checks else "passed"

    @property
    def culprits(self) -> set[str]:
        """The failed sources or models that must be fixed before downstream models can be built."""
        return {self.name} if self.failed_checks else self.blocked_by

    def as_row(self, build_order: int) -> tuple:
        """Return the outcome as a row matching ``OUTCOME_SCHEMA``."""
        counts = (
            len(self.results),
            len(self.failed_checks),
            sum(self.results.values()),
        )
        causes = (
            ", ".join(names) or None
            for names in (self.failed_checks, sorted(self.blocked_by))
        )
        return (
            build_order,
            *stored_name(self.name).split("."),
            self.status,
            *counts,
            *causes,
        )


def build_checked(
    models: Models, warehouse: Warehouse, checks: Sequence[Check] = ALL_CHECKS
) -> DataFrame:
    """Validate each source, then build and validate each model, skipping models downstream of a failure.

    This keeps invalid rows from propagating while unrelated marts are still refreshed. A mart that fails its own
    checks does not replace the stored version. Returns one ``BuildOutcome`` row per source and model.
    """
    sources = [table.name for table in (*RAW_TABLES, CURRENCY_RATES)]
    checks_by_table = {
        name: [check for check in checks if check.table == name]
        for name in [*sources, *MODELS]
    }
    outcomes = _build_in_order(models, warehouse, checks_by_table)
    rows = (
        outcome.as_row(build_order)
        for build_order, outcome in enumerate(outcomes, start=1)
    )
    return create_small_dataframe(models.spark, rows, OUTCOME_SCHEMA)


def rebuild_checked(models: Models, warehouse: Warehouse, root_name: str) -> DataFrame:
    """Rebuild and validate only the source or model ``root_name`` and its dependents, as ``build_checked`` would.

    Everything else is read from storage. Tables with foreign keys to a rebuilt model are not rebuilt with it, so
    their relationship checks run as part of that model's checks. Returns each model's ``status`` and, unless it
    was skipped, its ``failures`` and ``row_count``.
    """
    names = dependents_of(root_name)
    models = models.with_marts_of(
        warehouse, [mart for mart in list_built_marts(warehouse) if mart not in names]
    )

    def applies_to(check: Check, name: str) -> bool:
        return (
            check.table == name
            or isinstance(check, Relationship)
            and check.parent == name
        )

    def to_row(outcome: BuildOutcome) -> tuple:
        metrics = (
            (None, None)
            if outcome.blocked_by
            else (sum(outcome.results.values()), models[outcome.name].count())
        )
        return (
            outcome.name,
            outcome.status,
            *metrics,
            ", ".join(outcome.failed_checks) or None,
        )

    checks_by_table = {
        name: [check for check in ALL_CHECKS if applies_to(check, name)]
        for name in names
    }
    rows = run_concurrently(
        models.spark, to_row, _build_in_order(models, warehouse, checks_by_table)
    )
    schema = "model_name string, status string, failures bigint, row_count bigint, failed_checks string"
    return create_small_dataframe(models.spark, rows, schema)


def _build_in_order(
    models: Models, warehouse: Warehouse, checks: Mapping[str, list[Check]]
) -> list[BuildOutcome]:
    """Build and validate the tables named in ``checks`` in topological order, and commit the marts that pass."""
    outcomes: dict[str, BuildOutcome] = {}
    staged = {}
    for layer in topological_layers(list(checks)):
        upstream = {
            name: [outcomes[dep] for dep in get_inputs(name) if dep in checks]
            for name in layer
        }
        blockers = {
            name: set().union(*(outcome.culprits for outcome in upstream[name]))
            for name in layer
        }
        runnable = [name for name in layer if not blockers[name]]
        marts = [name for name in runnable if name in MARTS]
        staged.update(
            zip(
                marts,
                run_concurrently(
                    models.spark, partial(stage_mart, models, warehouse), marts
                ),
            )
        )
        results = count_failures(
            list(dict.fromkeys(check for name in runnable for check in checks[name])),
            models,
        )
        for name in layer:
            table_results = {
                check: results[check] for check in checks[name] if name in runnable
            }
            outcomes[name] = BuildOutcome(name, table_results, blockers[name])
    warehouse.commit(
        *(
            version
            for name, version in staged.items()
            if outcomes[name].status == "passed"
        )
    )
    return list(outcomes.values())
