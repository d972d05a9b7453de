from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.session import create_small_dataframe
from tallyhouse.storage import updates
from tallyhouse.storage.scratch import (
    IterationCheckpoint,
    materialized,
    create_scratch_folder,
)
from tallyhouse.storage.updates import stage_append, stage_upsert
from tallyhouse.storage.views import register_views
from tallyhouse.storage.warehouse import FORMATS, MAX_RETAINED_MANIFESTS, Warehouse
from tests.comparing import values
from tests.stops import reopen_warehouse

SALES_TABLE = "shop.sales"
JANUARY, FEBRUARY, MARCH = (date(2025, month, 10) for month in (1, 2, 3))


@pytest.fixture
def sales(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "id int, day date")


def test_staged_table_is_visible_only_after_commit(warehouse, sales):
    warehouse.commit(warehouse.stage(SALES_TABLE, sales((1, JANUARY))))
    staged_version = warehouse.stage(SALES_TABLE, sales((2, MARCH)))
    assert values(reopen_warehouse(warehouse).read(SALES_TABLE)) == [(1, JANUARY)]
    warehouse.commit(staged_version)
    assert values(reopen_warehouse(warehouse).read(SALES_TABLE)) == [(2, MARCH)]


def test_published_snapshot_excludes_unpublished_commits(warehouse, sales):
    warehouse.commit(warehouse.stage(SALES_TABLE, sales((1, JANUARY))))
    with pytest.raises(LookupError):
        warehouse.published().read(SALES_TABLE)
    warehouse.publish([SALES_TABLE])
    warehouse.commit(warehouse.stage(SALES_TABLE, sales((2, MARCH))))
    assert values(warehouse.published().read(SALES_TABLE)) == [(1, JANUARY)]


def test_concurrent_writes_to_different_tables_are_preserved(warehouse, sales):
    other_writer = reopen_warehouse(warehouse)
    warehouse.commit(warehouse.stage(SALES_TABLE, sales((1, JANUARY))))
    other_writer.commit(other_writer.stage("shop.returns", sales((2, MARCH))))
    assert sorted(reopen_warehouse(warehouse).tables) == ["shop.returns", SALES_TABLE]


def test_concurrent_write_to_same_table_is_rejected(warehouse, sales):
    other_writer = reopen_warehouse(warehouse)
    warehouse.commit(stage_append(warehouse, SALES_TABLE, sales((1, JANUARY)), "day"))
    with pytest.raises(RuntimeError, match=SALES_TABLE):
        other_writer.commit(
            stage_append(other_writer, SALES_TABLE, sales((2, MARCH)), "day")
        )
    assert values(reopen_warehouse(warehouse).read(SALES_TABLE)) == [(1, JANUARY)]


@pytest.mark.parametrize(
    ("file_format", "grain", "part"),
    [("parquet", "day", "2025-01-10"), ("orc", "year", "2025-01-01")],
)
def test_table_preserves_file_format_and_partition_grain(
    spark, tmp_path, sales, file_format, grain, part
):
    warehouse = Warehouse(spark, str(tmp_path), file_format, grain)
    warehouse.commit(
        warehouse.stage_partitioned(SALES_TABLE, sales((1, JANUARY)), "day")
    )
    assert list(warehouse.tables[SALES_TABLE].parts) == [part]
    assert values(Warehouse(spark, str(tmp_path)).read(SALES_TABLE)) == [(1, JANUARY)]
    assert (
        stage_append(
            Warehouse(spark, str(tmp_path), file_format),
            SALES_TABLE,
            sales((2, MARCH)),
            "day",
        ).grain
        == grain
    )
    (other_format,) = set(FORMATS) - {file_format}
    with pytest.raises(ValueError, match="same way"):
        stage_append(
            Warehouse(spark, str(tmp_path), other_format),
            SALES_TABLE,
            sales((2, MARCH)),
            "day",
        )


def test_date_filter_prunes_partitions(spark, tmp_path, sales):
    warehouse = Warehouse(spark, str(tmp_path), grain="day")
    for batch_df in (
        sales((1, JANUARY), (2, FEBRUARY)),
        sales((3, JANUARY), (2, MARCH)),
    ):
        updates_df = batch_df.select("day", "id").withMetadata(
            "day", {"comment": "The day."}
        )
        warehouse.commit(
            stage_upsert(warehouse, SALES_TABLE, updates_df, ["id"], "day")
        )
    register_views(warehouse, warehouse.tables)
    assert warehouse.read(SALES_TABLE).schema == updates_df.schema
    for table_df in (warehouse.read(SALES_TABLE), spark.table(SALES_TABLE)):
        assert values(table_df) == [(JANUARY, 1), (JANUARY, 3), (MARCH, 2)]

    # Deliberately corrupt one partition's files so the read fails unless that partition is pruned.
    (march_folder,) = warehouse.tables[SALES_TABLE].parts[str(MARCH)]
    for file in (tmp_path / march_folder).glob("*.parquet"):
        file.write_text("not parquet")
    for table_df in (warehouse.read(SALES_TABLE), spark.table(SALES_TABLE)):
        assert values(table_df.filter("day < '2025-03-01'"), "id") == [(1,), (3,)]


def test_upsert_rewrites_only_partitions_with_matched_keys(warehouse, sales):
    warehouse.commit(
        stage_append(
            warehouse,
            SALES_TABLE,
            sales((1, JANUARY), (2, JANUARY), (3, FEBRUARY)),
            "day",
        )
    )
    partitions_before = warehouse.tables[SALES_TABLE].parts
    warehouse.commit(
        stage_upsert(
            warehouse, SALES_TABLE, sales((1, MARCH), (4, FEBRUARY)), ["id"], "day"
        )
    )
    partitions_after = warehouse.tables[SALES_TABLE].parts
    assert values(warehouse.read(SALES_TABLE)) == [
        (1, MARCH),
        (2, JANUARY),
        (3, FEBRUARY),
        (4, FEBRUARY),
    ]
    assert partitions_after["2025-01-01"] != partitions_before["2025-01-01"]
    assert partitions_after["2025-02-01"][0] == partitions_before["2025-02-01"][0]


def test_repeated_appends_to_partition_are_compacted_once(
    warehouse, sales, monkeypatch
):
    monkeypatch.setattr(updates, "MAX_LOOSE_FOLDERS", 2)
    for sale_id in range(3):
        warehouse.commit(
            stage_append(warehouse, SALES_TABLE, sales((sale_id, JANUARY)), "day")
        )
    assert len(warehouse.tables[SALES_TABLE].parts["2025-01-01"]) == 1
    assert values(warehouse.read(SALES_TABLE), "id") == [(0,), (1,), (2,)]

    (compacted_folder,) = warehouse.tables[SALES_TABLE].parts["2025-01-01"]
    for sale_id in range(3, 6):
        warehouse.commit(
            stage_append(
                reopen_warehouse(warehouse),
                SALES_TABLE,
                sales((sale_id, JANUARY)),
                "day",
            )
        )
    assert warehouse.tables[SALES_TABLE].parts["2025-01-01"][:-1] == [compacted_folder]
    warehouse.commit(
        stage_upsert(warehouse, SALES_TABLE, sales((0, MARCH)), ["id"], "day")
    )
    assert values(warehouse.read(SALES_TABLE)) == [
        (0, MARCH),
        *((sale_id, JANUARY) for sale_id in range(1, 6)),
    ]


def test_superseded_folders_exclude_current_and_published_versions(warehouse, sales):
    old, published, current = (
        warehouse.stage(SALES_TABLE, sales((sale_id, JANUARY))) for sale_id in range(3)
    )
    warehouse.commit(published)
    warehouse.publish([SALES_TABLE])
    warehouse.commit(current)
    assert warehouse.superseded_folders() == [f"{warehouse.root}/{old.parts['all'][0]}"]
    assert warehouse.superseded_manifests() == [
        f"{warehouse.root}/_manifests/built/0000000001.json"
    ]


def test_writer_deletes_only_its_own_unreferenced_files(spark, warehouse, sales):
    warehouse.commit(external := warehouse.stage(SALES_TABLE, sales((0, JANUARY))))
    writer = Warehouse(spark, warehouse.root, keep_versions=2)
    published, old, previous, current, uncommitted = (
        writer.stage(SALES_TABLE, sales((sale_id, MARCH))) for sale_id in range(5)
    )
    writer.commit(published)
    writer.publish([SALES_TABLE])
    for version in (old, previous, current):
        writer.commit(version)
    remaining_folders = {
        str(folder.relative_to(writer.root))
        for folder in Path(writer.root, current.home).iterdir()
    }
    assert remaining_folders == set().union(
        *(
            version.writes
            for version in (external, published, previous, current, uncommitted)
        )
    )
    assert values(spark.table(SALES_TABLE)) == [(0, MARCH)]

    writer.publish([SALES_TABLE])
    assert (
        values(spark.table(SALES_TABLE)) == [(3, MARCH)]
        and not Path(writer.root, *published.writes).exists()
    )
    for _ in range(MAX_RETAINED_MANIFESTS):
        writer.commit(current)
    assert (
        len(list(Path(writer.root, "_manifests/built").glob("*.json")))
        == 1 + MAX_RETAINED_MANIFESTS
    )


def test_iteration_checkpoint_retains_only_latest_result(sales):
    checkpoint = IterationCheckpoint()
    first_df = checkpoint.store(sales((1, JANUARY)))
    file = Path(first_df.inputFiles()[0].removeprefix("file:"))
    assert (
        values(checkpoint.store(first_df.union(first_df))) == [(1, JANUARY)] * 2
        and not file.exists()
    )


def test_views_expose_rows_and_descriptions(spark, warehouse, sales):
    sales_df = sales((1, JANUARY), (2, MARCH)).withMetadata(
        "day", {"comment": "The sale's day."}
    )
    warehouse.commit(
        warehouse.stage_partitioned(SALES_TABLE, sales_df, "day").with_properties(
            description="What was sold."
        ),
        warehouse.stage_partitioned("shop.returns", sales(), "day"),
    )
    register_views(warehouse, warehouse.tables)
    assert values(spark.table(SALES_TABLE)) == [(1, JANUARY), (2, MARCH)]
    assert spark.table("shop.returns").count() == 0
    assert spark.catalog.getTable(SALES_TABLE).description == "What was sold."
    assert spark.catalog.listColumns(SALES_TABLE)[1].description == "The sale's day."


def test_materialized_files_are_deleted_on_context_exit(sales):
    with materialized(sales((1, JANUARY))) as materialized_df:
        assert values(materialized_df) == [(1, JANUARY)]
        file = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "step"
        )
