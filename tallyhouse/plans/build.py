"""Full and partial builds of the warehouse marts."""

from collections.abc import Sequence
from functools import partial

from tallyhouse.models.catalog import (
    MARTS,
    MODELS,
    STAGING_VIEWS,
    Models,
    get_downstream_models,
    topological_layers,
    stored_name,
)
from tallyhouse.models.glossary import with_column_comments
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import INPUTS
from tallyhouse.storage.warehouse import TableVersion, Warehouse


def register_staging_views(models: Models) -> None:
    """Register each staging model as a temp view of the same name for use in ``spark.sql``."""
    for name in STAGING_VIEWS:
        models[name].createOrReplaceTempView(name)


def list_built_marts(warehouse: Warehouse) -> list[str]:
    """Return the names of the marts that exist in ``warehouse``."""
    return [name for name in MARTS if stored_name(name) in warehouse.tables]


def stage_mart(
    models: Models, warehouse: Warehouse, name: str, grain: str | None = None
) -> TableVersion:
    """Write a mart and its descriptions without committing, and point ``models`` at the staged files."""
    model = MODELS[name]
    df = with_column_comments(name, models[name])
    if model.partition_by:
        balanced = models.bucketed >= {"raw_orders", "raw_order_items"}
        version = warehouse.stage_partitioned(
            stored_name(name), df, model.partition_by, grain, balanced=balanced
        )
    else:
        version = warehouse.stage(stored_name(name), df)
    models[name] = warehouse.load(version)
    return version.with_properties(description=model.description)


def refresh_marts(
    models: Models, warehouse: Warehouse, marts: Sequence[str] = MARTS
) -> None:
    """Replace ``marts`` in a single commit. Each is computed once, and downstream marts read its staged files."""
    versions = []
    for layer in topological_layers(marts):
        versions += run_concurrently(
            models.spark, partial(stage_mart, models, warehouse), layer
        )
    warehouse.commit(*versions)


def rebuild_marts(models: Models, warehouse: Warehouse, marts: Sequence[str]) -> None:
    """Rebuild only ``marts``. Other marts are left unchanged and read from their existing files when needed."""
    unchanged_marts = [
        mart for mart in list_built_marts(warehouse) if mart not in marts
    ]
    refresh_marts(models.with_marts_of(warehouse, unchanged_marts), warehouse, marts)


def rebuild_downstream(models: Models, warehouse: Warehouse, name: str) -> list[str]:
    """Rebuild the marts downstream of the source or model ``name`` (inclusive) and return their names."""
    stale_marts = [model for model in dependents_of(name) if model in MARTS]
    rebuild_marts(models, warehouse, stale_marts)
    return stale_marts


def dependents_of(name: str) -> list[str]:
    """Return the source or model ``name`` and its direct and transitive dependents, in build order."""
    if name not in MODELS and name not in INPUTS:
        raise LookupError(f"There is no model or source called {name}.")
    return list(dict.fromkeys([name, *get_downstream_models([name])]))
