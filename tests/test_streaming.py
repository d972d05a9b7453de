"""Compare streaming jobs with brute-force results on the edge-case dataset, using shuffled batches and restarts."""

import os
import random
import shutil
from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.models.staging import EVENT_DEDUP_KEY
from tallyhouse.sources.schemas import (
    ORDERS,
    PAYMENTS,
    PRODUCT_EXTRACTS,
    WEB_EVENTS,
    SourceTable,
)
from tallyhouse.statements import statement
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming import clickstream, folding, sales
from tallyhouse.streaming.runner import read_file_stream
from tests.comparing import assert_rows_equal, run_sql, values
from tests.shops import make_rows, write_rows
from tests.stops import reopen_warehouse, count_rows_written_since, stopping_at_commit


def write_feed_file(folder: Path, table: SourceTable, rows: list[dict]) -> None:
    """Write the next file to a stream's source folder, using its index as the modification time to order the files."""
    file_index = len(list(folder.glob("*.parquet")))
    write_rows(folder / f"{file_index}.parquet", table, rows)
    os.utime(folder / f"{file_index}.parquet", (file_index, file_index))


@pytest.fixture
def drain(spark, awkward_shop, warehouse, tmp_path) -> Callable[..., Warehouse]:
    """Run a job over full tables in three micro-batches, interrupting it once before and once right after a commit."""

    def run(job: Callable, *tables: SourceTable) -> Warehouse:
        for table in tables:
            rows = run_sql(f"select * from {table.name}", awkward_shop)
            random.Random(table.name).shuffle(rows)
            for batch_index in range(3):
                write_feed_file(tmp_path / table.name, table, rows[batch_index::3])
        streams = [
            read_file_stream(
                spark, table, str(tmp_path / table.name), files_per_batch=1
            )
            for table in tables
        ]
        with stopping_at_commit(2):
            job(*streams, reopen_warehouse(warehouse))
        with stopping_at_commit(1, committed=True):
            job(*streams, reopen_warehouse(warehouse))
        job(*streams, reopen_warehouse(warehouse))
        return reopen_warehouse(warehouse)

    return run


def group_rows(rows: list[dict], *keys: str) -> list[list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return list(groups.values())


def test_deduplicates_events_regardless_of_arrival_delay(drain, awkward_shop):
    landed_df = drain(clickstream.land_events, WEB_EVENTS).read(
        clickstream.LANDED_EVENTS
    )
    events = run_sql(statement("stg_web_events"), awkward_shop)
    landed_ids = {event_id for (event_id,) in values(landed_df, "event_id")}
    assert_rows_equal(
        landed_df, [event for event in events if event["event_id"] in landed_ids]
    )
    assert len(landed_ids) < len(events)
    for duplicates in group_rows(events, *EVENT_DEDUP_KEY):
        assert sum(event["event_id"] in landed_ids for event in duplicates) == 1


def test_session_flags_accumulate_across_batches(drain, awkward_shop):
    expected = []
    for events in group_rows(
        run_sql(statement("stg_web_events"), awkward_shop), "session_id"
    ):
        event_names, timestamps = {event["event_name"] for event in events}, [
            event["event_ts"] for event in events
        ]
        order_ids = {
            event["order_id"] for event in events if event["event_name"] == "purchase"
        } - {None}
        stages = (
            "page_view",
            "view_product",
            "add_to_cart",
            "checkout_start",
            "purchase",
        )
        aggregates = (
            len(events),
            min(timestamps),
            max(timestamps),
            max(order_ids, default=None),
        )
        expected.append(
            (
                events[0]["session_id"],
                *(stage in event_names for stage in stages),
                *aggregates,
            )
        )
    assert values(
        clickstream.read_session_funnel(drain(clickstream.track_sessions, WEB_EVENTS))
    ) == sorted(expected)


def test_activity_windows_match_gap_based_sessionization(drain, awkward_shop):
    windows = []
    for events in group_rows(
        run_sql(statement("stg_web_events"), awkward_shop), "session_id"
    ):
        events.sort(key=itemgetter("event_ts"))
        for index, event in enumerate(events):
            if index == 0 or event["event_ts"] - events[index - 1][
                "event_ts"
            ] > timedelta(minutes=30):
                windows.append([])
            windows[-1].append(event)
    expected = [
        {
            "session_id": window[0]["session_id"],
            "spell_start": window[0]["event_ts"],
            "spell_end": window[-1]["event_ts"],
            "event_count": len(window),
            "purchased": any(event["event_name"] == "purchase" for event in window),
        }
        for window in windows
    ]
    assert_rows_equal(
        drain(clickstream.track_activity, WEB_EVENTS).read(
            clickstream.ACTIVITY_WINDOWS
        ),
        expected,
    )


def test_late_event_merges_activity_windows_across_month_boundary(
    spark, warehouse, tmp_path
):
    source_dir = tmp_path / "feed"
    for timestamps, expected_counts in (
        (["2025-01-31T23:40", "2025-02-01T00:40"], [1, 1]),
        (["2025-02-01T00:10"], [3]),
    ):
        write_feed_file(
            source_dir,
            WEB_EVENTS,
            [{"session_id": "a", "event_ts": timestamp} for timestamp in timestamps],
        )
        clickstream.track_activity(
            read_file_stream(spark, WEB_EVENTS, str(source_dir)), warehouse
        )
        assert [
            count
            for (count,) in values(
                warehouse.read(clickstream.ACTIVITY_WINDOWS), "event_count"
            )
        ] == expected_counts


def test_keeps_latest_record_per_product(drain, awkward_shop):
    changes_by_product = group_rows(
        run_sql("select * from product_extracts", awkward_shop), "product_id"
    )
    expected = [
        max(rows, key=itemgetter("updated_at", "extracted_at"))
        for rows in changes_by_product
    ]
    assert_rows_equal(
        sales.CURRENT_PRODUCTS.read(drain(sales.track_products, PRODUCT_EXTRACTS)),
        expected,
    )


@pytest.fixture
def feed_batch(
    spark, warehouse, tmp_path
) -> Callable[[Callable, SourceTable, list[dict]], int]:
    """Run a job on one additional micro-batch and return the number of rows written."""

    def run(job: Callable, table: SourceTable, rows: list[dict]) -> int:
        versions_before = warehouse.tables
        write_feed_file(tmp_path / "feed", table, rows)
        job(read_file_stream(spark, table, str(tmp_path / "feed")), warehouse)
        return count_rows_written_since(warehouse, versions_before)

    return run


def test_product_batch_writes_only_new_or_updated_records(feed_batch, warehouse):
    products = [(product_id, "2025-02-01") for product_id in range(100)]
    batches = [
        products,
        [(7, "2025-03-01")],
        [*products, (8, "2025-01-01"), (7, "2025-04-01"), (100, "2025-01-01")],
    ]
    rows_written = [
        feed_batch(
            sales.track_products,
            PRODUCT_EXTRACTS,
            make_rows("product_id updated_at", *rows),
        )
        for rows in batches
    ]
    assert rows_written == [100, 1, 2]
    months = [
        updated_at.month
        for _, updated_at in values(
            sales.CURRENT_PRODUCTS.read(warehouse), "product_id", "updated_at"
        )
    ]
    assert months == [2] * 7 + [4] + [2] * 92 + [1]


def test_funnel_read_reaggregates_only_recently_updated_sessions(
    feed_batch, warehouse, capsys
):
    def read_plan_has_aggregate() -> bool:
        clickstream.read_session_funnel(warehouse).explain()
        return "Aggregate" in capsys.readouterr().out

    events = [{"session_id": f"{index:03d}"} for index in range(100)]
    assert (
        feed_batch(clickstream.track_sessions, WEB_EVENTS, events) == 100
        and not read_plan_has_aggregate()
    )
    assert feed_batch(clickstream.track_sessions, WEB_EVENTS, events[:1]) == 1
    reaggregated_counts = []
    replace(
        clickstream.SESSION_PROGRESS,
        combine=lambda df: reaggregated_counts.append(df.count()) or df,
    ).read(warehouse)
    assert reaggregated_counts == [2]
    assert values(clickstream.read_session_funnel(warehouse), "event_count") == [
        (1,)
    ] * 99 + [(2,)]
    assert (
        feed_batch(clickstream.track_sessions, WEB_EVENTS, events[:30]) == 100
        and not read_plan_has_aggregate()
    )
    assert values(clickstream.read_session_funnel(warehouse), "event_count") == [
        (1,)
    ] * 70 + [(2,)] * 29 + [(3,)]


def test_small_batches_are_compacted_into_one_delta(spark, warehouse, monkeypatch):
    monkeypatch.setattr(folding, "MAX_RECENT_BATCHES", 3)
    visits = folding.MergeOnReadTable(
        "live.visits", "id", lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    for batch_size in (50, 1, 2, 1):
        warehouse.commit(
            visits.stage(warehouse, spark.range(batch_size).selectExpr("id", "1L as n"))
        )
    assert len(warehouse.tables[visits.name].parts[folding.RECENT]) == 1
    assert values(visits.read(warehouse)) == [
        (0, 4),
        (1, 2),
        *((visit_id, 1) for visit_id in range(2, 50)),
    ]


def test_activity_batch_rewrites_only_window_start_date_partition(
    feed_batch, warehouse
):
    start = datetime(2025, 1, 1)
    daily_events = [
        {"session_id": f"day-{day}", "event_ts": start + timedelta(days=day)}
        for day in range(20)
    ]
    long_session_events = [
        {"session_id": "a", "event_ts": start + timedelta(minutes=30 * step)}
        for step in range(150)
    ]
    assert (
        feed_batch(
            clickstream.track_activity,
            WEB_EVENTS,
            daily_events + long_session_events[:-1],
        )
        == 21
    )
    assert (
        feed_batch(clickstream.track_activity, WEB_EVENTS, long_session_events[-1:])
        == 2
    )
    assert values(warehouse.read(clickstream.ACTIVITY_WINDOWS), "event_count") == [
        (1,)
    ] * 20 + [(150,)]


def test_stream_fails_if_checkpoint_is_lost_after_first_batch(feed_batch, warehouse):
    feed_batch(clickstream.land_events, WEB_EVENTS, [{"session_id": "a"}])
    shutil.rmtree(f"{warehouse.root}/_checkpoints")
    with pytest.raises(Exception, match="another checkpoint"):
        feed_batch(clickstream.land_events, WEB_EVENTS, [{"session_id": "b"}])


def test_stream_fails_if_table_is_behind_checkpoint(feed_batch, warehouse):
    feed_batch(clickstream.land_events, WEB_EVENTS, [{"session_id": "a"}])
    previous_version = warehouse.tables[clickstream.LANDED_EVENTS]
    feed_batch(clickstream.land_events, WEB_EVENTS, [{"session_id": "b"}])
    warehouse.commit(previous_version)
    with pytest.raises(
        Exception, match="due batch 1, but its checkpoint offers batch 2"
    ):
        feed_batch(clickstream.land_events, WEB_EVENTS, [{"session_id": "c"}])


def test_empty_source_folder_creates_empty_table(spark, warehouse, tmp_path):
    (tmp_path / "feed").mkdir()
    sales.track_revenue(
        read_file_stream(spark, ORDERS, str(tmp_path / "feed")), warehouse
    )
    assert values(warehouse.read(sales.DAILY_REVENUE)) == []


def test_reads_late_file_with_old_modification_time(spark, warehouse, tmp_path):
    source_dir = tmp_path / "feed"
    write_rows(source_dir / "today.parquet", WEB_EVENTS, [{"session_id": "a"}])
    for _ in range(2):
        clickstream.track_sessions(
            read_file_stream(spark, WEB_EVENTS, str(source_dir)), warehouse
        )
        write_feed_file(source_dir, WEB_EVENTS, [{"session_id": "a"}])
    assert values(clickstream.read_session_funnel(warehouse), "event_count") == [(2,)]
