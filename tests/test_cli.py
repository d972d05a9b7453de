import pytest
from pyspark.sql import functions as F

from tallyhouse import cli
from tallyhouse.commands import HISTORY_SOURCES, EXIT_CHECKS_FAILED, REPORTS
from tallyhouse.models.catalog import MARTS, Models
from tallyhouse.sources.formats import read_input
from tallyhouse.sources.schemas import ORDERS
from tallyhouse.storage.warehouse import Warehouse, get_unqualified_name
from tests.comparing import values
from tests.shops import CLEAN_SHOP, write_rows, write_shop
from tests.stops import reopen_warehouse


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)


def run(warehouse: Warehouse, *arguments: str, at: str = "2025-05-01T07:00") -> int:
    return cli.main([*arguments, "--warehouse", warehouse.root, "--run-time", at])


def test_daily_pipeline_end_to_end(spark, tidy_shop, warehouse, tmp_path, capsys):
    assert (
        run(warehouse, "daily", "--source", tidy_shop, "--storage-format", "orc") == 0
    )
    assert "139 of 139 checks passed" in capsys.readouterr().out
    assert len(warehouse.published().tables) == len(MARTS) + 1

    assert (
        run(
            warehouse,
            "report",
            "revenue_yesterday",
            "--output",
            str(tmp_path / "yesterday"),
        )
        == 0
    )
    assert values(
        spark.read.parquet(str(tmp_path / "yesterday")),
        "order_channel",
        "gross_revenue",
    ) == [("web", 33)]
    assert run(warehouse, "report", "profiles_at_order_time") == 0
    assert (
        run(
            warehouse,
            "sql",
            "select sum(gross_revenue) from mart_finance.fct_revenue_daily",
        )
        == 0
    )
    assert "55.00" in capsys.readouterr().out
    assert run(warehouse, "views") == 0
    assert spark.table("mart_core.fct_orders").count() == 3
    assert run(warehouse, "docs") == 0
    assert "Stock-keeping unit." in capsys.readouterr().out
    assert (
        run(warehouse, "build", "--from", "stg_payments", "--storage-format", "orc")
        == 0
    )
    assert run(warehouse, "build", "--from", "stg_payments", "--checked") == 0
    assert run(warehouse, "superseded") == 0
    assert [
        run(warehouse, "report", monitor)
        for monitor in ("load_volumes", "arrival_lags")
    ] == [1, 1]


def test_exit_code_signals_data_quality_failures(warehouse, tmp_path, capsys):
    shop = write_shop(
        tmp_path / "shop", **CLEAN_SHOP | {"raw_shipments": [{"order_id": 99}]}
    )
    assert run(warehouse, "check", "--source", shop, "--suite", "invariants") == 0
    orphan_check = "relationships_raw_shipments_order_id"
    assert (
        run(
            warehouse,
            "check",
            "--source",
            shop,
            "--only",
            orphan_check,
            "--store-failures",
        )
        == EXIT_CHECKS_FAILED
    )
    assert f"FAILED {orphan_check}: 1" in capsys.readouterr().out
    assert values(
        reopen_warehouse(warehouse).read(f"audit.{orphan_check}"), "order_id"
    ) == [(99,)]
    assert (
        run(
            warehouse,
            "sql",
            f"select order_id + 1000 from {orphan_check}",
            "--unpublished",
        )
        == 0
    )
    assert "1099" in capsys.readouterr().out
    assert (
        run(warehouse, "check", "--source", shop, "--only", "raw_shipments")
        == EXIT_CHECKS_FAILED
    )
    assert "3 of 4 checks passed" in capsys.readouterr().out
    assert (
        run(warehouse, "build", "--source", shop, "--from", "raw_orders", "--checked")
        == EXIT_CHECKS_FAILED
    )
    assert run(warehouse, "quarantine", "--source", shop) == 0
    assert (
        run(
            warehouse,
            "sql",
            "select upper(reason) from quarantine_raw_shipments",
            "--unpublished",
        )
        == 0
    )
    assert "ORPHAN" in capsys.readouterr().out
    assert run(warehouse, "freshness", "--source", shop) == EXIT_CHECKS_FAILED

    shop_with_duplicates = write_shop(
        tmp_path / "twins", raw_orders=[{"order_id": 1}, {"order_id": 1}]
    )
    assert (
        run(warehouse, "land", "--source", shop_with_duplicates) == EXIT_CHECKS_FAILED
    )


def test_batch_with_new_column_updates_facts_and_appears_in_diff(
    spark, tidy_shop, warehouse, tmp_path
):
    assert run(warehouse, "land", "--source", tidy_shop) == 0
    assert run(warehouse, "update", "--grain", "day") == 0
    reopen_warehouse(warehouse).publish(["mart_core.fct_orders"])

    batch_path = str(tmp_path / "delivery")
    diff_path = str(tmp_path / "changes")
    overrides = {
        "order_id": F.lit(4).cast("long"),
        "order_ts": F.expr("order_ts - interval 1 day"),
        "gift": F.lit(True),
    }
    read_input(spark, tidy_shop, "raw_orders").filter("order_id = 1").withColumns(
        overrides
    ).write.parquet(batch_path)
    for _ in range(2):
        assert (
            run(warehouse, "append", "raw_orders", batch_path, at="2025-05-02T07:00")
            == 0
        )
    assert values(reopen_warehouse(warehouse).read("raw.raw_orders"), "gift") == [
        (True,),
        (None,),
        (None,),
        (None,),
    ]

    assert run(warehouse, "update", "--grain", "day") == 0
    assert run(warehouse, "compare", "fct_orders", "--output", diff_path) == 0
    diff_rows = values(
        spark.read.parquet(diff_path),
        "order_id",
        "difference",
        "new_customer_order_type",
    )
    assert diff_rows == [(1, "changed", "repeat"), (4, "added", "new")]


def test_append_upserts_resent_order_and_reload_removes_deleted_order(
    spark, tidy_shop, warehouse, tmp_path
):
    def read_rows(table: str, *columns: str) -> list[tuple]:
        return values(
            reopen_warehouse(warehouse).read(table).filter("order_id < 3"),
            "order_id",
            *columns,
        )

    assert (
        run(warehouse, "land", "--source", tidy_shop) == run(warehouse, "update") == 0
    )
    resent_order = CLEAN_SHOP["raw_orders"][0] | {"status": "cancelled"}
    for name, order, exit_code in (
        ("good", resent_order, 0),
        ("bad", resent_order | {"grand_total": None}, EXIT_CHECKS_FAILED),
    ):
        write_rows(tmp_path / name, ORDERS, [order])
        assert run(warehouse, "append", "raw_orders", str(tmp_path / name)) == exit_code
    assert read_rows("raw.raw_orders", "status", "grand_total") == [
        (1, "cancelled", 22),
        (2, "paid", 33),
    ]
    assert read_rows("mart_core.fct_orders", "customer_order_type") == [
        (1, "repeat"),
        (2, "new"),
    ]
    assert read_rows("mart_core.fct_order_items", "is_completed") == [
        (1, False),
        (2, True),
        (2, True),
    ]

    shop_after_delete = write_shop(
        tmp_path / "smaller",
        **CLEAN_SHOP | {"raw_orders": CLEAN_SHOP["raw_orders"][1:]},
    )
    assert (
        run(warehouse, "land", "--source", shop_after_delete)
        == run(warehouse, "update")
        == 0
    )
    assert read_rows("mart_core.fct_orders") == [(2,)]


def test_report_accepts_command_line_parameters(spark, tidy_shop, warehouse, tmp_path):
    report_args = (
        "report",
        "top_products",
        "--source",
        tidy_shop,
        "--output",
        str(tmp_path / "top"),
    )
    assert run(warehouse, *report_args, "--set", "days=365", "--set", "top=1") == 0
    assert values(spark.read.parquet(str(tmp_path / "top")), "sku", "revenue") == [
        ("sku-1", 30)
    ]


def test_loads_thresholds_from_settings_file(spark, tidy_shop, warehouse, tmp_path):
    settings_path = tmp_path / "shop.toml"
    output_path = str(tmp_path / "overdue")
    report_args = (
        "report",
        "overdue_orders",
        "--source",
        tidy_shop,
        "--settings",
        str(settings_path),
        "--output",
        output_path,
    )
    settings_path.write_text(
        "ship_within_days = 0\nmoney_tolerance = 0.05\ncalendar_end = 2030-01-01"
    )
    assert run(warehouse, *report_args) == 0
    assert values(spark.read.parquet(output_path), "order_id") == [(2,)]
    for invalid_setting in ("ship_within_weeks = 1", "ship_within_days = 'one'"):
        settings_path.write_text(invalid_setting)
        with pytest.raises(SystemExit, match="2"):
            run(warehouse, *report_args)


def test_report_logs_missing_mart_before_first_publish(warehouse, caplog):
    assert run(warehouse, "report", "dead_inventory") == 1
    assert "no table mart_core.dim_products" in caplog.text


@pytest.mark.parametrize(
    "arguments",
    [
        "report top_products --set weeks=1",
        "report top_products --set days=many",
        "check --only raw_nothing",
    ],
)
def test_rejects_invalid_arguments_before_any_job_runs(warehouse, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(warehouse, *arguments.split())


@pytest.mark.parametrize(
    ("command", "text"),
    [("report", "Products that once sold"), ("stream", "Cut each session")],
)
def test_help_describes_each_choice(capsys, command, text):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert text in capsys.readouterr().out


def test_jobs_outside_the_daily_run(awkward_shop, warehouse, tmp_path):
    assert run(warehouse, "snapshot", "--backfill", "--source", awkward_shop) == 0
    assert run(warehouse, "merge", "--source", awkward_shop) == 0
    assert run(warehouse, "update", "--source", awkward_shop) == 0
    assert (
        run(warehouse, "build", "--only", "fct_revenue_daily", "--source", awkward_shop)
        == 0
    )
    assert run(warehouse, "verify", "--source", awkward_shop) == 0
    write_rows(
        tmp_path / "feeds/raw_orders.parquet/0.parquet",
        ORDERS,
        CLEAN_SHOP["raw_orders"],
    )
    assert run(warehouse, "stream", "revenue", "--source", str(tmp_path / "feeds")) == 0
    assert sorted(reopen_warehouse(warehouse).tables) == [
        "live.revenue_daily",
        "mart_core.fct_order_items",
        "mart_core.fct_orders",
        "mart_finance.fct_revenue_daily",
        "raw.raw_customers_merged",
        "snapshots.scd2_customers",
        "snapshots.scd2_products",
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_empty_input(spark, empty_shop, name):
    models = Models.over(spark, empty_shop)
    for history, source in HISTORY_SOURCES.items():
        models[get_unqualified_name(history.name)] = history.replay(models[source.name])
    expected_counts = {
        "monthly_books": 60,
        "funnel_waterfall": 5,
        "link_health": 11,
        "row_counts": 9,
        "load_volumes": 9,
    }
    assert len(models.apply(REPORTS[name]).collect()) == expected_counts.get(name, 0)
