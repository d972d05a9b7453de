"""Making warehouse tables readable by SQL under their names, such as ``mart_finance.fct_revenue_daily``."""

from __future__ import annotations

from collections.abc import Iterable
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from tallyhouse.storage.warehouse import TableVersion, Warehouse


def register_views(warehouse: Warehouse, names: Iterable[str]) -> None:
    """Create or replace a catalog view over each table's current files, including table and column comments.

    Called during publishing. With a shared metastore, dashboard tools discover the marts through these views.
    """
    spark = warehouse.spark
    for name in names:
        version, schema_name = warehouse.tables[name], name.split(".")[0]
        location = sql_literal(f"{warehouse.root}/{schema_name}")
        spark.sql(f"create schema if not exists {schema_name} location {location}")
        columns = ", ".join(
            f"`{field.name}` comment {sql_literal(field.metadata.get('comment', ''))}"
            for field in version.schema
        )
        description = sql_literal(version.properties.get("description", ""))
        spark.sql(
            f"create or replace view {name} ({columns}) comment {description} as {_build_scan_sql(warehouse, version)}"
        )


def register_session_views(warehouse: Warehouse, names: Iterable[str]) -> None:
    """Register each table as a session-scoped view named by ``get_session_view_name``, so dashboards are unaffected."""
    for name in names:
        warehouse.read(name).createOrReplaceTempView(get_session_view_name(name))


def get_session_view_name(name: str) -> str:
    """Return the unqualified table name, or ``schema_table`` for the ``kept`` and ``quarantine`` schemas."""
    schema, table = name.split(".")
    return f"{schema}_{table}" if schema in ("kept", "quarantine") else table


def _build_scan_sql(warehouse: Warehouse, version: TableVersion) -> str:
    folders = ",".join(
        folder for folders in version.parts.values() for folder in folders
    )
    if not folders:
        null_columns = (
            f"cast(null as {field.dataType.simpleString()}) as `{field.name}`"
            for field in version.schema
        )
        return f"select {', '.join(null_columns)} where false"
    columns = ", ".join(f"`{name}`" for name in version.schema.names)
    base_path = sql_literal(f"{warehouse.root}/{version.home}")
    return f"select {columns} from {version.file_format}.`{warehouse.root}/{{{folders}}}` with (basePath = {base_path})"


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
