"""Model registry: the available models, their target schemas, and dependency resolution."""

import inspect
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from graphlib import TopologicalSorter
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models import core, finance, intermediate, marketing, recent, staging
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.formats import read_input_if_needed
from tallyhouse.sources.schemas import CURRENCY_RATES, INPUTS
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse, get_unqualified_name


@dataclass(frozen=True)
class Model:
    """A model's build function and target schema. Marts also have a ``key``, and large facts a date partition."""

    build: Callable[..., DataFrame]
    schema: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None

    @property
    def name(self) -> str:
        """The name of the model and of its table or view."""
        return self.build.__name__

    @property
    def description(self) -> str:
        """The first line of the build function's docstring."""
        return inspect.getdoc(self.build).splitlines()[0]

    @property
    def inputs(self) -> list[str]:
        """The names of the source tables and models that this model reads."""
        return [
            name
            for name in inspect.signature(self.build).parameters
            if name not in ("spark", "settings")
        ]


# Listed in dependency order: every model comes after its inputs.
MODELS = {
    model.name: model
    for model in (
        Model(staging.stg_customers, "staging"),
        Model(staging.stg_categories, "staging"),
        Model(staging.stg_products, "staging"),
        Model(staging.stg_orders, "staging"),
        Model(staging.stg_order_items, "staging"),
        Model(staging.stg_payments, "staging"),
        Model(staging.stg_shipments, "staging"),
        Model(staging.stg_web_sessions, "staging"),
        Model(staging.stg_web_events, "staging"),
        Model(intermediate.int_orders_enriched, "intermediate"),
        Model(intermediate.int_customer_first_order, "intermediate"),
        Model(intermediate.int_session_funnel, "intermediate"),
        Model(core.dim_dates, "mart_core", ("date_day",)),
        Model(core.fct_orders, "mart_core", ("order_id",), partition_by="order_date"),
        Model(
            core.fct_order_items,
            "mart_core",
            ("order_item_id",),
            partition_by="order_date",
        ),
        Model(core.dim_customers, "mart_core", ("customer_id",)),
        Model(core.dim_products, "mart_core", ("product_id",)),
        Model(
            finance.fct_revenue_daily, "mart_finance", ("order_date", "order_channel")
        ),
        Model(
            finance.fct_margin_by_category,
            "mart_finance",
            ("order_date", "parent_category_name"),
        ),
        Model(
            finance.fct_payments_summary,
            "mart_finance",
            ("payment_date", "payment_method"),
        ),
        Model(
            marketing.fct_customer_cohorts,
            "mart_marketing",
            ("cohort_month", "months_since_first_order"),
        ),
        Model(marketing.dim_customers_rfm, "mart_marketing", ("customer_id",)),
        Model(
            marketing.fct_funnel_daily,
            "mart_marketing",
            ("session_date", "utm_source", "device"),
        ),
        Model(
            marketing.fct_channel_attribution,
            "mart_marketing",
            ("order_date", *marketing.CAMPAIGN_TAGS),
        ),
    )
}

STAGING_VIEWS = tuple(
    name for name, model in MODELS.items() if model.schema == "staging"
)
MARTS = tuple(
    name for name, model in MODELS.items() if model.schema.startswith("mart_")
)

EVENTS_BY_SESSION = intermediate.events_by_session.__name__


def stored_name(name: str) -> str:
    """Return the qualified ``schema.table`` name of a model or landed source."""
    if name in MODELS:
        return f"{MODELS[name].schema}.{name}"
    return f"staging.{name}" if name == CURRENCY_RATES.name else f"raw.{name}"


def get_inputs(name: str) -> list[str]:
    """Return a model's direct dependencies, or an empty list for a source."""
    return MODELS[name].inputs if name in MODELS else []


def topological_layers(names: Sequence[str]) -> Iterator[list[str]]:
    """Yield ``names`` in layers that depend only on earlier layers, ignoring dependencies outside ``names``."""
    sorter = TopologicalSorter(
        {name: set(get_inputs(name)).intersection(names) for name in names}
    )
    sorter.prepare()
    while layer := sorted(sorter.get_ready()):
        yield layer
        sorter.done(*layer)


def get_downstream_models(names: Iterable[str]) -> list[str]:
    """Return the models in ``names`` and all models transitively downstream of ``names``, in build order."""
    affected = set(names)
    for model in MODELS.values():
        if affected.intersection(model.inputs):
            affected.add(model.name)
    return [name for name in MODELS if name in affected]


class Models:
    """Resolve source tables and models by name as lazy DataFrames: ``models["fct_orders"]``.

    A model is built from its inputs unless a stored copy is registered under its name. Each plan is built only
    once, even when requested from multiple threads. ``bucketed`` lists the sources read as bucketed tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_source: Callable[[str], DataFrame],
        settings: Settings = DEFAULTS,
    ):
        self.spark = spark
        self.settings = settings
        self.bucketed: set[str] = set()
        self._read_source = read_source
        self._stored: dict[str, Callable[..., DataFrame]] = {}
        self._derived: dict[str, Callable[[], DataFrame]] = {}
        self._frames: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        file_format: str = "parquet",
    ) -> "Models":
        """Create models from a directory of landed source tables."""
        return cls(
            spark,
            partial(read_input_if_needed, spark, data_dir, file_format=file_format),
            settings,
        )

    @classmethod
    def landed_in(
        cls,
        warehouse: Warehouse,
        settings: Settings = DEFAULTS,
        *,
        bucketed: bool = False,
    ) -> "Models":
        """Create models from the source tables landed in ``warehouse``. Columns not yet ingested are null.

        With ``bucketed``, bucketed tables can be joined and grouped on their bucket key without a shuffle.
        """
        load = warehouse.load_bucketed if bucketed else warehouse.load

        def read_source(name: str) -> DataFrame:
            df = load(warehouse.version_of(stored_name(name)))
            missing_fields = [
                field for field in INPUTS[name].fields if field.name not in df.columns
            ]
            return df.withColumns(
                {
                    field.name: F.lit(None).cast(field.dataType)
                    for field in missing_fields
                }
            )

        models = cls(warehouse.spark, read_source, settings)
        if bucketed:
            models.bucketed = {
                get_unqualified_name(name)
                for name, version in warehouse.tables.items()
                if version.bucketed_folder
            }
        if "raw_orders" in models.bucketed:
            models._derived["fct_orders"] = partial(
                models.apply, core.orders_typed_by_id
            )
        return models

    def with_marts_of(
        self, warehouse: Warehouse, marts: Iterable[str] = MARTS
    ) -> "Models":
        """Return models with the same sources that read ``marts`` from ``warehouse`` instead of recomputing them."""
        models = Models(self.spark, self.__getitem__, self.settings)
        models._derived = {
            name: partial(self.__getitem__, name) for name in self._derived
        }
        models.use_stored(warehouse, map(stored_name, marts))
        return models

    def since(self, day: date) -> "Models":
        """Return models whose facts are correct from ``day`` on. Older rows may be pruned from scans and aggregates."""
        models = Models(self.spark, self.__getitem__, self.settings)
        models._derived = {
            build.__name__: partial(models.apply, build, day=day)
            for build in recent.MODELS
        }
        models._stored = {
            name: partial(read, since=day) for name, read in self._stored.items()
        }
        return models

    def group_events_once(self) -> None:
        """Materialize per-session event aggregates on first use, for reuse by the funnel mart and session checks.

        Materialization is skipped if events are already bucketed by session, as joining the materialized copy to
        sessions would require a shuffle.
        """

        def aggregate_events() -> DataFrame:
            df = self.apply(intermediate.events_by_session)
            return df if "raw_web_events" in self.bucketed else materialize(df)

        self._derived[EVENTS_BY_SESSION] = aggregate_events
        self._derived["int_session_funnel"] = partial(
            self.apply, intermediate.sessions_with_progress
        )

    def use_stored(self, warehouse: Warehouse, tables: Iterable[str]) -> None:
        """Register each ``schema.table`` under its unqualified name. File listing is deferred until first access."""
        self._stored |= {
            get_unqualified_name(table): partial(warehouse.read, table)
            for table in tables
        }

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._frames:
                self._frames[name] = self._open(name)
            return self._frames[name]

    def __contains__(self, name: str) -> bool:
        return any(
            name in registry
            for registry in (MODELS, INPUTS, self._stored, self._derived, self._frames)
        )

    def __setitem__(self, name: str, df: DataFrame) -> None:
        self._frames[name] = df

    def apply(self, function: Callable[..., DataFrame], **options: object) -> DataFrame:
        """Call a model or report, injecting tables by parameter name. Pass optional arguments in ``options``.

        A report that reads many tables can declare a single ``tables`` parameter to receive this instance.
        """
        context = {"spark": self.spark, "settings": self.settings, "tables": self}
        inputs = {
            name: context[name] if name in context else self[name]
            for name, parameter in inspect.signature(function).parameters.items()
            if parameter.default is parameter.empty and name not in options
        }
        return function(**inputs, **options)

    def _open(self, name: str) -> DataFrame:
        if loader := self._stored.get(name) or self._derived.get(name):
            return loader()
        return (
            self.apply(MODELS[name].build)
            if name in MODELS
            else self._read_source(name)
        )
